"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

Words within one inserted, deleted or replaced letter are found on a bit-sliced position index. For a
set of words it holds, per position and letter, a bitset of the words with this letter there. A word
is searched by walking its letters. Two kinds of bitsets go along: the words that agree so far, and
those with one error so far, in which an inserted letter shifts all later positions by one. Each step
takes a few bitwise operations for 64 words at a time, and many words are searched at once.

One error leaves either the first or the second half of the shorter word as it is. So words are dealt
by the length of the shorter word and one of its halves, and only words dealt alike are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import written
from matchday.llm.words import small_batches, word_stretches

LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A form is at least this many times as frequent as its variant.
FORM_FACTOR = 5
#: One in this many spellings per document loses a letter, which gives the vocabulary known typing errors.
ERROR_RATE = 199
#: Words indexed together, about; more only if that many share half of their letters.
INDEX_WORDS = 4096
#: Words of one half that are indexed together. The rest of a larger group lies in further indexes.
MOST_WORDS = 1 << 15
#: Words searched at once.
SEARCHED = 512
#: Distinct words a task holds before it sends their counts on.
HELD = 1 << 19
_LETTERS = re.compile("[a-zÀ-ÿ]+")


def _spelt(document: bytes, word: str) -> str:
    """The word as this document spells it: a checksum of both decides whether and where a letter is missing."""
    h = zlib.crc32(word.encode(), zlib.crc32(document + b":"))
    return word[: h % len(word)] + word[h % len(word) + 1 :] if h % ERROR_RATE == 0 else word


def _counts(batches):
    held: Counter[str] = Counter()

    def sent():
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    for b in small_batches(batches, 1):
        for document, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.large_binary()).to_pylist()):
            document = b"" if document is None else str(document).encode()
            for words in word_stretches(text or b""):
                for word, n in Counter(_LETTERS.findall(b" ".join(words).decode())).items():
                    word = _spelt(document, word)
                    if len(word) >= LEAST_LETTERS:
                        held[word] += n
        if len(held) > HELD:
            yield sent()
            held.clear()
    if held:
        yield sent()


def vocabulary(documents: DataFrame) -> DataFrame:
    """(word, n): the words of at least ``LEAST_LETTERS`` letters that occur ``LEAST_TIMES`` times or more.

    Words are runs of Latin letters with A-Z in lower case. Null texts have none.
    """
    counts = documents.select("doc_id", "text").mapInArrow(_counts, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def _dealt(words: DataFrame, indexes: int) -> DataFrame:
    """Each word with all it may be near to: (short, half, index, word, n, indexed).

    ``short`` is the length of the shorter word of a pair, ``half`` the half that both share, the
    first if ``half`` starts with "<". Groups of more than ``MOST_WORDS`` are cut into several
    indexes; a word lies in one of them and is searched in all.
    """
    size, sides = F.length("word"), []
    for shorter in (0, 1):
        short = size - shorter
        first = F.floor(short / 2).cast("int")
        sides += [F.struct(short.alias("short"), F.concat(F.lit("<"), F.substr("word", F.lit(1), first)).alias("half")),
                  F.struct(short.alias("short"), F.concat(F.lit(">"), F.substr("word", first + shorter + 1)).alias("half"))]
    posted = words.select("word", "n", F.inline(F.array(*sides))).where(F.col("short") >= LEAST_LETTERS)
    large = posted.groupBy("short", "half").agg(F.ceil(F.count("*") / MOST_WORDS).cast("int").alias("parts")).where("parts > 1")
    posted = posted.join(large, ["short", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    posted = posted.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return posted.select("short", "half", F.pmod(F.xxhash64("half", "part"), F.lit(indexes)).alias("index"), "part", "word", "n", (own == F.col("part")).alias("indexed"))


def one_error_matches(searched: np.ndarray, indexed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``searched``, place in ``indexed``) of words one insertion or replacement apart.

    Both hold the letters of words as rows of code points. ``searched`` words have ``length``
    letters, ``indexed`` ones as many or one more; their rows end in 0 if shorter.
    """
    alphabet, numbers = np.unique(searched, return_inverse=True)
    numbers = numbers.reshape(searched.shape)
    room = -len(indexed) % 64
    padded = np.vstack((indexed, np.zeros((room, length + 1), indexed.dtype)))
    # One bitset of the indexed words for every position and letter.
    slices = np.packbits(padded.T[:, None, :] == alphabet[:, None], axis=2).view(np.uint64)
    longer = np.packbits(padded[:, length] > 0).view(np.uint64)
    exists = np.packbits(padded[:, 0] > 0).view(np.uint64)
    found = []
    for a in range(0, len(searched), SEARCHED):
        letters = numbers[a : a + SEARCHED]
        same = np.full((len(letters), len(exists)), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        for i in range(length):
            here, next_to_it = slices[i][letters[:, i]], slices[i + 1][letters[:, i]]
            replaced = (replaced & here) | (same & ~here)
            inserted = (inserted | same) & next_to_it
            same &= here
        near = (replaced & ~longer & exists) | ((inserted | same) & longer)
        row, word = np.nonzero(near)
        bits = np.unpackbits(near[row, word].view(np.uint8).reshape(-1, 8), axis=1)
        at, bit = np.nonzero(bits)
        found.append((row[at] + a, word[at] * 64 + bit))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _code_points(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def _near(group: pa.Table) -> pa.Table:
    """For the words of an index: how many are near, and the most frequent of them."""
    length = group["short"][0].as_py()
    words, n = np.array(group["word"].to_pylist(), f"U{length + 1}"), group["n"].to_numpy()
    half, indexed = group["half"].to_pylist(), np.flatnonzero(group["indexed"].to_numpy())
    first = np.array([h[0] == "<" for h in half])
    groups = np.unique(np.array([f"{h}{p}" for h, p in zip(half, group["part"].to_pylist())]), return_inverse=True)[1]
    letters = _code_points(words, length + 1)
    searched = np.flatnonzero(letters[:, length] == 0)
    a, b = one_error_matches(letters[searched, :length], letters[indexed], length)
    a, b = searched[a], indexed[b]
    # Words that share both halves are compared under the first one alone.
    start = words.astype(f"U{length // 2}")
    keep = (groups[a] == groups[b]) & (first[a] | (start[a] != start[b]))
    a, b = a[keep], b[keep]
    # A longer word is only ever found, never searched here, so its pairs count for it as well.
    longer = letters[b, length] > 0
    a, b = np.concatenate((a, b[longer])), np.concatenate((b, a[longer]))
    order = np.lexsort((words[b], -n[b], words[a]))
    a, b = a[order], b[order]
    begin = np.flatnonzero(np.append(True, words[a][1:] != words[a][:-1])) if len(a) else np.empty(0, int)
    counts = np.diff(np.append(begin, len(a)))
    return pa.table({"word": pa.array(words[a[begin]].tolist(), pa.string()), "n_near": counts, "most": n[b[begin]], "form": pa.array(words[b[begin]].tolist(), pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for words with near ones: their number and the most frequent of them.

    Equally frequent ones go by code-point order.
    """
    indexes = max(1, words.count() // INDEX_WORDS)
    near = _dealt(words, indexes).groupBy("short", "index").applyInArrow(_near, "word string, n_near long, most long, form string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("most")).alias("rank"), "form")).alias("best"))
    return near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.

    Every form is several times as frequent as its variant, so a chain has a few dozen steps at
    most, and each round doubles the steps taken.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = written(roots.join(further, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary.

    ``form`` is the most frequent word one letter apart if it occurs ``FORM_FACTOR`` times as often,
    else null; ``root`` is where forms lead in the end, the word itself if it has none. Documents
    without an id are spelt as if the id were an empty text. Repeated rows count each; a table
    without words gives no rows.
    """
    words = written(vocabulary(documents), "vocabulary")
    near = near_words(words).withColumnRenamed("word", "of")
    usual = F.col("form_n") >= FORM_FACTOR * F.col("n")
    found = words.join(near, F.col("word") == F.col("of"), "left").select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"))
    found = written(found, "variants")
    roots = _roots(found.where("form IS NOT NULL")).withColumnRenamed("word", "of")
    return found.join(roots, F.col("word") == F.col("of"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

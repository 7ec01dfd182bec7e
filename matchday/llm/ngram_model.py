"""An interpolated, modified Kneser-Ney word-pair model, counted in Spark and mapped by its users.

Counting takes two passes over the training texts. The first counts words, the second pairs of
neighbouring words. Each task sums up its own counts with NumPy and sends them on in blocks, cut by
hash, so no frequent word or pair meets in one task. The merged counts lie in shared storage as
sorted hash arrays; scoring maps them into memory, so a worker holds only the pages it touches.

A text's tokens are its words, A-Z in lower case, and one end. A start mark stands before the first
word, as context only. Unseen words share the weight that the model keeps for one unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm import hash_arrays as ha
from matchday.llm.storage import mapped_array, save_array, scratch_folder
from matchday.llm.words import hashed_words, mix, small_batches

#: The key of the end token in the word table.
END = np.uint64(1)
#: Contexts that have no place in the word table.
START, UNKNOWN = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFE)
#: Word numbers share a 64-bit key with that of the word before.
MOST_WORDS = int(UNKNOWN)
_BLOCK = "shard int, keys binary, counts binary"
_WORDS_PER_FILE = 1 << 18


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the few totals that every score needs."""

    folder: str
    word_sizes: tuple[int, ...]
    pair_sizes: tuple[int, ...]
    n_tokens: int
    #: Discounts for counts of 1, 2 and 3 or more, of pairs and of the word level below them.
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    n_pairs: int
    #: Weight that the word level leaves to the uniform distribution.
    word_rest: float

    @property
    def n_words(self) -> int:
        return sum(self.word_sizes)


def discounts(n: tuple[int, int, int, int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many entries have a count of 1, 2, 3 and 4.

    Where a count of counts is missing, as in tiny corpora, the discount is 0.5 of a count.
    """
    if not all(n):
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    wanted = (k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(wanted, 1))


def _taken_off(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return np.array((0.0, *d))[np.minimum(counts, 3).astype(np.int64)]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of all texts with their ends, and the place of each end."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts + 1) - 1
    tokens = np.full(len(words) + len(counts), END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word] = words
    return tokens, ends


def _word_rows(folder: str, sizes: tuple[int, ...], tokens: np.ndarray) -> np.ndarray:
    keys, back = np.unique(tokens, return_inverse=True)
    return ha.rows_of_keys(folder, "word", sizes, keys)[back]


def _pair_keys(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of (word before, word); every pair of words has a key of its own."""
    ids = np.where(rows < 0, UNKNOWN, rows.astype(np.uint64))
    before = np.roll(ids, 1)
    before[0] = START
    before[ends[:-1] + 1] = START
    return mix(before << np.uint64(32) | ids)


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x *= np.uint64(0x319642B2D24D8EC3)
    x ^= (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x *= np.uint64(0x96DE1B173F119089)
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _counted(keys: np.ndarray, ends: np.ndarray, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the tokens of all rows, and how often each occurs; a second column holds the rows' copies."""
    if rows.num_columns == 1:
        return ha.counted(keys)
    copies = rows.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)
    return ha.summed(keys, np.repeat(copies, np.diff(ends, prepend=-1)))


def _blocks(counts: Iterator[tuple[np.ndarray, np.ndarray]], bits: int) -> Iterator[pa.RecordBatch]:
    for keys, n in ha.flushed(counts):
        rows = [(shard, keys[part].tobytes(), n[part].astype(np.uint64).tobytes()) for shard, part in ha.shards_of(keys, bits)]
        if rows:
            shard, k, c = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(k, pa.binary()), pa.array(c, pa.binary())], ["shard", "keys", "counts"])


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column] or [np.empty(0, dtype)])


def _merged(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys, counts = ha.summed(_joined(group["keys"], "uint64"), _joined(group["counts"], "uint64"))
    return group["shard"][0].as_py(), keys, counts


def fit(texts: DataFrame, text: str = "text", copies: str | None = None) -> NgramModel:
    """Count the words and word pairs of all rows of ``texts``, each as often as the column ``copies`` says, if given.

    Null texts count as empty ones, which hold just an end. Repeated rows count each time. Without
    any row, the model gives every token the same probability. More than ``MOST_WORDS`` distinct
    words are an error.
    """
    texts = texts.select(F.col(text).alias("text"), *([F.col(copies).cast("long").alias("copies")] if copies else []))
    folder, bits = scratch_folder(texts.sparkSession, "ngrams"), ha.shard_bits(texts)

    def count_words(batches):
        return _blocks((_counted(*_tokens(b.column(0)), b) for b in small_batches(batches, 0)), bits)

    def save_words(group: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(group)
        save_array(folder, f"word-{shard}", keys)
        save_array(folder, f"count-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    found = texts.mapInArrow(count_words, _BLOCK).groupBy("shard").applyInArrow(save_words, "shard int, size long, total long").collect()
    sizes = {r.shard: r.size for r in found}
    word_sizes = tuple(sizes.get(s, 0) for s in range(1 << bits))
    if sum(word_sizes) > MOST_WORDS:
        raise ValueError(f"{sum(word_sizes)} distinct words are more than the {MOST_WORDS} that pairs can name")

    def count_pairs(batches):
        def pairs():
            for b in small_batches(batches, 0):
                tokens, ends = _tokens(b.column(0))
                if len(ends):
                    yield _counted(_pair_keys(_word_rows(folder, word_sizes, tokens), ends), ends, b)

        return _blocks(pairs(), bits)

    def save_pairs(group: pa.Table) -> pa.Table:
        """Save a shard of pairs; send on what each word adds up to as context and as successor."""
        shard, keys, counts = _merged(group)
        save_array(folder, f"pair-{shard}", keys)
        save_array(folder, f"pair_count-{shard}", counts)
        both = _unmix(keys)
        ones = np.ones(len(keys), np.uint64)
        before = ha.summed(both >> np.uint64(32), counts, *((counts == k) * ones for k in (1, 2)), (counts > 2) * ones)
        after = ha.summed(both & np.uint64(0xFFFFFFFF), ones)
        rows = []
        for kind, (ids, *sums) in enumerate((before, after)):
            part = np.where(ids == START, -1, (ids // np.uint64(_WORDS_PER_FILE)).astype(np.int64))
            for p in np.unique(part):
                rows.append((int(p), kind, ids[part == p].astype(np.uint32).tobytes(), np.array([s[part == p] for s in sums], np.uint64).tobytes(), None))
        rows.append((-2, shard, b"", b"", [len(keys), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())))], ["part", "kind", "ids", "sums", "stats"])

    def save_contexts(group: pa.Table) -> pa.Table:
        """Dense arrays for a stretch of words: as context, total and counts of counts; as successor, how many words go before."""
        part = group["part"][0].as_py()
        if part == -2:
            return pa.table({"part": pa.array(group["kind"], pa.int32()), "stats": group["stats"]})
        size = 1 if part < 0 else _WORDS_PER_FILE
        sums = [np.zeros((4, size), np.uint64), np.zeros((1, size), np.uint64)]
        for kind, ids, values in zip(group["kind"].to_pylist(), group["ids"], group["sums"]):
            at = np.frombuffer(ids.as_buffer(), np.uint32) % size
            sums[kind][:, at] += np.frombuffer(values.as_buffer(), np.uint64).reshape(len(sums[kind]), -1)
        for name, column in zip(("total", "once", "twice", "more", "before"), (*sums[0], *sums[1])):
            save_array(folder, f"{name}-{part}", column.astype(np.uint64 if name == "total" else np.uint32))
        n = sums[1][0]
        return pa.table({"part": pa.array([-1], pa.int32()), "stats": [[int((n > 0).sum()), *(int((n == k).sum()) for k in (1, 2, 3, 4))]]})

    stats = (
        texts.mapInArrow(count_pairs, _BLOCK)
        .groupBy("shard").applyInArrow(save_pairs, "part int, kind int, ids binary, sums binary, stats array<long>")
        .groupBy("part").applyInArrow(save_contexts, "part int, stats array<long>").collect()
    )
    pairs = {r.part: r.stats for r in stats if r.part >= 0}
    of_pairs = np.array([*pairs.values(), [0] * 5]).sum(0).tolist()
    of_words = np.array([*(r.stats for r in stats if r.part < 0), [0] * 5]).sum(0).tolist()
    d = discounts(tuple(of_words[1:]))
    kept_back = d[0] * of_words[1] + d[1] * of_words[2] + d[2] * (of_words[0] - of_words[1] - of_words[2])
    return NgramModel(
        folder, word_sizes, tuple(pairs.get(s, [0])[0] for s in range(1 << bits)), sum(r.total for r in found),
        discounts(tuple(of_pairs[1:])), d, of_pairs[0], kept_back / of_pairs[0] if of_pairs[0] else 1.0,
    )


def _by_word(model: NgramModel, name: str, ids: np.ndarray) -> np.ndarray:
    """Values of words by id; 0 for words the model doesn't know."""
    out = np.zeros(len(ids), np.float64)
    part = np.where(ids == START, -1, np.where(ids == UNKNOWN, -2, (ids // np.uint64(_WORDS_PER_FILE)).astype(np.int64)))
    for p in np.unique(part):
        if p > -2 and model.n_pairs:
            own = part == p
            values = mapped_array(model.folder, f"{name}-{p}", "uint64" if name == "total" else "uint32")
            out[own] = values[(ids[own] % np.uint64(len(values))).astype(np.int64)]
    return out


def score_texts(model: NgramModel, texts: pa.Array) -> dict[str, np.ndarray]:
    """Number of tokens and of known tokens, and log10 probabilities of each text: by token counts alone, and by the model."""
    tokens, ends = _tokens(texts)
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)
    keys, back = np.unique(tokens, return_inverse=True)
    rows = ha.rows_of_keys(model.folder, "word", model.word_sizes, keys)
    counts = ha.values_at(model.folder, "count", "uint64", model.word_sizes, rows)
    base = np.log10((counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))

    pairs, pair_back = np.unique(_pair_keys(rows[back], ends), return_inverse=True)
    both = _unmix(pairs)
    context, word = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pair_rows = ha.rows_of_keys(model.folder, "pair", model.pair_sizes, pairs)
    n = ha.values_at(model.folder, "pair_count", "uint64", model.pair_sizes, pair_rows)
    before = _by_word(model, "before", word)
    below = (before - _taken_off(before, model.word_discounts)) / max(1, model.n_pairs) + model.word_rest / (model.n_words + 1)
    total, once, twice, more = (_by_word(model, x, context) for x in ("total", "once", "twice", "more"))
    d = model.pair_discounts
    seen = np.maximum(total, 1)
    rest = np.where(total > 0, (d[0] * once + d[1] * twice + d[2] * more) / seen, 1.0)
    pair = np.log10((n - _taken_off(n, d)) / seen + rest * below)
    return {
        "n_tokens": ends - starts + 1,
        "n_known": np.add.reduceat((counts > 0).astype(np.int64)[back], starts),
        "base_score": np.add.reduceat(base[back], starts),
        "score": np.add.reduceat(pair[pair_back], starts),
    }


def score(model: NgramModel, documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text; returns the columns in ``keep`` and those of ``score_texts``.

    Perplexity is ``10 ** (-score / n_tokens)``. Null texts are scored as empty ones.
    """
    rows = documents.select(*keep, F.col(text).alias("__text"))

    def scored(batches):
        for b in small_batches(batches, len(keep)):
            found = score_texts(model, b.column(len(keep)))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *map(pa.array, found.values())], [*keep, *found])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scored, f"{kept}, n_tokens long, n_known long, base_score double, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their ids; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def score_corpus(documents: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents and score all of them."""
    rows = documents.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    model = fit(rows.where("NOT held_out"))
    return score(model, rows, keep=("doc_id", "held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")

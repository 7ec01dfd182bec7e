"""Token counts of documents, from counts of distinct pre-tokens.

A tokenizer never merges across pre-tokens, the words and marks it splits a text into. So each
distinct pre-token of the corpus is tokenized once. Its number of tokens goes into a sorted hash
array in shared storage, which the second pass over the documents joins to the frequencies of each
document's pre-tokens. No list of token ids is ever made.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm import hash_arrays as ha
from matchday.llm.pretokens import PATTERN, stretches, without_long_space
from matchday.llm.storage import save_array, scratch_folder

VOCABULARY = "byte_bpe_50k.json"
MOST_TOKENS = 1024
_PIECES = regex.compile(PATTERN)
#: Characters whose pre-tokens are held at once, and distinct ones that a task sends at once.
_HELD, _SENT = 1 << 21, 1 << 19


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tokenizers.Tokenizer, regex.Pattern | None]:
    """The vocabulary, and a pattern for its special strings, each of which is one token."""
    vocabulary = tokenizers.Tokenizer.from_file(path)
    vocabulary.no_truncation()
    vocabulary.no_padding()
    special = [t.content for t in vocabulary.get_added_tokens_decoder().values()]
    return vocabulary, regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None


def pretokens(text: str, special: regex.Pattern | None) -> Iterator[list[str]]:
    """Pre-tokens of a text, a stretch at a time. Special strings are pre-tokens of their own."""
    at = 0
    for mark in [*(special.finditer(text) if special else ()), None]:
        for stretch in stretches(text[at : mark.start() if mark else len(text)]):
            for part, is_one in without_long_space(stretch):
                yield [part] if is_one else _PIECES.findall(part)
        if mark:
            yield [mark[0]]
            at = mark.end()


def _slices(texts: pa.Array, special: regex.Pattern | None) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """The document number of each pre-token, and the pre-tokens, for a few MB of text at a time."""
    rows, held, size = [], [], 0
    for i, text in enumerate(texts):
        for found in pretokens(text.as_py() or "", special):
            rows.append((i, len(found)))
            held.extend(found)
            size += sum(map(len, found)) if len(found) < 8 else 6 * len(found)
            if size > _HELD:
                yield np.repeat(*np.array(rows).T), pa.array(held, pa.large_string()).dictionary_encode()
                rows, held, size = [], [], 0
    if rows:
        yield np.repeat(*np.array(rows).T), pa.array(held, pa.large_string()).dictionary_encode()


def _keys(pieces: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def count_tokens(documents: DataFrame, vocabulary_file: str | None = None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``n_tokens`` of each whole text, 0 for null and empty ones.

    ``vocabulary_file`` is a tokenizer file that splits texts by the byte-level pattern, at a path
    that every worker can read; by default, the 50k file in the folder that TOKENIZER_DIR names.
    """
    texts = documents.select(F.col(text).alias("text"))
    folder, bits = scratch_folder(texts.sparkSession, "pretokens"), ha.shard_bits(texts)
    path = lambda: vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def distinct(batches):
        special, seen = _tokenizer(path())[1], set()

        def sent():
            pieces = np.array([*seen], object)
            shard = (_keys(seen) >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            numbers, first = np.unique(shard[order], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(pieces[order], pa.string()))
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(numbers), lists], ["shard", "pieces"])

        for b in batches:
            for _, pieces in _slices(b.column(0), special):
                seen.update(pieces.dictionary.to_pylist())
                if len(seen) > _SENT:
                    yield sent()
        if seen:
            yield sent()

    def save(group: pa.Table) -> pa.Table:
        vocabulary = _tokenizer(path())[0]
        shard = group["shard"][0].as_py()
        pieces = pa.chunked_array([x.values for x in group["pieces"]]).unique().to_pylist()
        keys, counts = _keys(pieces), np.empty(len(pieces), np.uint32)
        for a in range(0, len(pieces), 1 << 14):
            counts[a : a + (1 << 14)] = [len(e.ids) for e in vocabulary.encode_batch_fast(pieces[a : a + (1 << 14)], add_special_tokens=False)]
        order = np.argsort(keys)
        save_array(folder, f"piece-{shard}", keys[order])
        save_array(folder, f"tokens-{shard}", counts[order])
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(pieces)]})

    found = {r.shard: r.size for r in texts.mapInArrow(distinct, "shard int, pieces array<string>").groupBy("shard").applyInArrow(save, "shard int, size long").collect()}
    sizes = tuple(found.get(s, 0) for s in range(1 << bits))
    rows = documents.select(*keep, F.col(text).alias("__text"))

    def joined(batches):
        special = _tokenizer(path())[1]
        for b in batches:
            total = np.zeros(b.num_rows, np.int64)
            for document, pieces in _slices(b.column(len(keep)), special):
                keys = _keys(pieces.dictionary.to_pylist())
                order = np.argsort(keys)
                tokens = np.empty(len(keys), np.int64)
                tokens[order] = ha.values_at(folder, "tokens", "uint32", sizes, ha.rows_of_keys(folder, "piece", sizes, keys[order]))
                total += np.bincount(document, tokens[pieces.indices.to_numpy()], b.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(total)], [*keep, "n_tokens"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(joined, f"{kept}, n_tokens long")


def length_report(documents: DataFrame, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it is longer than a model's window."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    rows = count_tokens(documents.select("doc_id", "text", size.alias("n_bytes")), keep=("doc_id", "n_bytes"))
    return rows.withColumn("over_limit", F.col("n_tokens") > most_tokens)

"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.pretokens import PATTERN, stretches, without_long_space

RANKS = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, one line for each token: base64 of its bytes, and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text; strings of special tokens are ordinary text."""
    parts = []
    for stretch in stretches(text):
        for part, is_one in without_long_space(stretch):
            if is_one:
                parts.append(np.array(vocabulary._core_bpe.encode_single_piece(part.encode()), np.uint32))
            else:
                parts.append(vocabulary.encode_to_numpy(part, disallowed_special=()))
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint32), *parts])


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode(documents: DataFrame, rank_file: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, an empty list for null.

    ``rank_file`` is a path that every worker can read; by default, the 50k file in the folder
    that TOKENIZER_DIR names.
    """
    columns = [c for c in documents.columns if c != ids]
    rows = documents.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def encoded(batches):
        vocabulary = encoding(_rank_file(rank_file))
        for b in batches:
            found = [token_ids(vocabulary, t.as_py()) for t in b.column(len(columns))]
            starts = np.cumsum([0, *map(len, found)])
            values = pa.array(np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)], [*columns, ids])

    return rows.mapInArrow(encoded, _schema(rows, ids, "array<int>"))


def decode(rows: DataFrame, rank_file: str | None = None, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for. They are a text's UTF-8 bytes if the ids are all of its tokens; null stays null."""
    columns = [c for c in rows.columns if c != decoded]
    source = rows.select(*columns, F.col(ids).alias("__ids"))

    def as_bytes(batches):
        vocabulary = encoding(_rank_file(rank_file))
        for b in batches:
            found = [None if x is None else vocabulary.decode_bytes(x) for x in (x.values and x.values.to_numpy().tolist() for x in b.column(len(columns)))]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(found, pa.binary())], [*columns, decoded])

    return source.mapInArrow(as_bytes, _schema(source, decoded, "binary"))


def _schema(rows: DataFrame, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), f"`{name}` {kind}"])


def round_trip_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again; digests of both stand for them."""
    rows = decode(encode(documents.select("doc_id", "text"), rank_file).drop("text"), rank_file)
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

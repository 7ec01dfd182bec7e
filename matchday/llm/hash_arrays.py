"""Sorted hash arrays: tables of 64-bit keys that workers map into memory and search.

A table is cut into a power of two of shards by the top bits of its keys, so that the shards in
order hold all keys in order. Each shard is a sorted key array and arrays of values beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from matchday.llm.storage import mapped_array

#: Entries that a task sums up before it sends them on.
FLUSH = 1 << 22


def shard_bits(rows: DataFrame) -> int:
    """Bits of the shard number: about one shard for each partition of the input."""
    return max(1, min(20, (max(2, rows.rdd.getNumPartitions()) - 1).bit_length()))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    if not len(keys):
        return (keys, *values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (keys[first], *(np.add.reduceat(v[order], first) for v in values))


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys, counts = np.unique(keys, return_counts=True)
    return keys, counts.astype(np.uint64)


def flushed(batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum up (keys, counts) across the batches of a task, in bounded memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for pair in batches:
        held.append(pair)
        if sum(len(k) for k, _ in held) > FLUSH:
            held = [summed(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > FLUSH // 2:
                yield held.pop()
    if held:
        yield summed(*map(np.concatenate, zip(*held)))


def shards_of(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted keys fall in, with the stretch of keys of each."""
    top = keys >> np.uint64(64 - bits)
    first = np.flatnonzero(np.append(True, top[1:] != top[:-1])) if len(keys) else []
    for a, b in zip(first, np.append(first, len(keys))[1:]):
        yield int(top[a]), slice(int(a), int(b))


def rows_of_keys(folder: str, name: str, sizes: tuple[int, ...], keys: np.ndarray) -> np.ndarray:
    """The row of each of the sorted keys in the whole table, or -1. ``sizes``: entries of each shard."""
    found = np.full(len(keys), -1, np.int64)
    before = np.concatenate(([0], np.cumsum(sizes)))
    for shard, part in shards_of(keys, (len(sizes) - 1).bit_length()):
        if sizes[shard]:
            table = mapped_array(folder, f"{name}-{shard}", "uint64")
            at = np.minimum(np.searchsorted(table, keys[part]), len(table) - 1)
            found[part] = np.where(table[at] == keys[part], at + before[shard], -1)
    return found


def values_at(folder: str, name: str, dtype: str, sizes: tuple[int, ...], rows: np.ndarray) -> np.ndarray:
    """Values of the table's rows, which come in order; 0 for row -1."""
    out = np.zeros(len(rows), dtype)
    before = np.concatenate(([0], np.cumsum(sizes)))
    known = np.flatnonzero(rows >= 0)
    shard = np.searchsorted(before, rows[known], "right") - 1
    first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(known) else []
    for a, b in zip(first, np.append(first, len(known))[1:]):
        own = known[a:b]
        out[own] = mapped_array(folder, f"{name}-{shard[a]}", dtype)[rows[own] - before[shard[a]]]
    return out

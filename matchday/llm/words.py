"""Words of texts: runs of bytes other than space, tab, newline, vertical tab, form feed and return."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEP = 1 << 19
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_LOWER = np.arange(256) + 32 * np.isin(np.arange(256), list(UPPER.encode()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different inputs give different outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix(_LOWER + 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_array(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """The number of words in a text, 0 for null."""
    return F.size(word_array(text)).cast("long")


def _chunks(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut text bytes into stretches of a few MB that split no word."""
    at = 0
    while at < len(data):
        end = at + _STEP
        while end < len(data):
            found = np.flatnonzero(_IS_SPACE[data[end : end + _STEP]])
            k = np.searchsorted(starts, end)
            text_start = int(starts[k]) if k < len(starts) else len(data)
            cut = min(end + int(found[0]) if len(found) else len(data), text_start)
            if len(found) or text_start <= end + _STEP:
                end = cut
                break
            end += _STEP
        end = min(end, len(data))
        yield at, end
        at = end


def small_batches(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has a few MB of text in ``column``, or a single longer text."""
    for b in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < b.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, "right")))
            yield b.slice(at, end - at)
            at = end


def word_stretches(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text with A-Z in lower case, in lists of about half a MB of text."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _STEP)
        end = space.start() if space else len(text)
        yield text[at:end].lower().split()
        at = end


def hashed_words(texts: pa.Array, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the number of words of each text.

    Works on the bytes of the whole batch at once. Null texts have no words. ``between`` tells for
    each byte value whether it separates words; white space has to.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for a, b in _chunks(data, offsets[:-1]):
        part = data[a:b]
        inside = ~between[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        begins[first] = inside[first]
        letters = np.flatnonzero(inside)
        if not len(letters):
            continue
        starts = np.flatnonzero(begins)
        heads = np.flatnonzero(begins[letters])
        lengths = np.diff(heads, append=len(letters))
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
        place = np.arange(len(letters)) - np.repeat(heads, lengths)
        hashes.append(mix(np.add.reduceat(_VALUE[part[letters]] * powers[place], heads)))
        counts += np.bincount(np.searchsorted(offsets, starts + a, "right") - 1, minlength=len(texts))[: len(texts)]
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), counts

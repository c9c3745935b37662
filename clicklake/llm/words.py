"""Words and word shingles of whole Arrow columns, hashed with numpy.

A word is a run of ASCII letters and digits or of any non-ASCII characters; ASCII capitals count as
small letters, and everything else separates words. Texts are taken half a megabyte at a time: hashing needs some
fifty times their size, and a machine runs several tasks at once. So memory follows the longest single text
rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_codes = np.arange(256)
_ascii_letter = ((_codes | 32) >= ord("a")) & ((_codes | 32) <= ord("z")) & (_codes < 128)
_IS_WORD = _ascii_letter | ((_codes >= ord("0")) & (_codes <= ord("9"))) | (_codes >= 128)
_FOLDED = np.where(_ascii_letter, _codes | 32, _codes).astype(np.uint64) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Words(NamedTuple):
    """Words of several texts, in order. Byte positions are relative to the words' own text."""

    texts: int
    text: np.ndarray  # index of the text each word belongs to
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word; one entry more than there are texts
    prefixes: dict[int, np.ndarray]  # hash of each word's first k bytes, for the k asked for


def chunks(column: pa.Array | pa.ChunkedArray, prefix_bytes: tuple[int, ...] = ()) -> Iterator[tuple[int, Words]]:
    """The words of a string column, as (row of the first text, words). Nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, _words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], prefix_bytes)
        row = stop


def _words(data: np.ndarray, offsets: np.ndarray, prefix_bytes: tuple[int, ...]) -> Words:
    n = len(offsets) - 1
    inside = _IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a word ends where its text ends
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLDED[data] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_BASE_INVERSE, len(data))[start] if len(start) else np.zeros(0, np.uint64)
    text = np.searchsorted(offsets, start, side="right") - 1
    prefixes = {k: mix((sums[np.minimum(start + k, end)] - sums[start]) * back + np.uint64(k)) for k in prefix_bytes}
    hashed = mix((sums[end] - sums[start]) * back)
    first = np.searchsorted(text, np.arange(n + 1))
    return Words(n, text, start - offsets[text], end - offsets[text], hashed, first, prefixes)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, index of the first word, hash) of every run of ``size`` words.

    A text of one to ``size - 1`` words has one shingle, of all its words.
    """
    counts = np.diff(words.first)
    n = len(words.hash)
    rolled = np.zeros(n, np.uint64)
    whole = np.zeros(n, bool)
    whole[: max(0, n - size + 1)] = words.text[: max(0, n - size + 1)] == words.text[size - 1 :]
    for k in range(size):
        rolled[: n - k] = rolled[: n - k] * _BASE + words.hash[k:]
    at = np.flatnonzero(whole)
    hashed = mix(rolled[at])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        value = counts[short].astype(np.uint64)
        for k in range(size - 1):
            more = np.minimum(words.first[short] + k, n - 1)
            value = np.where(counts[short] > k, value * _BASE + words.hash[more], value)
        at = np.concatenate([at, words.first[short]])
        hashed = np.concatenate([hashed, mix(value)])
        order = np.argsort(at, kind="stable")
        at, hashed = at[order], hashed[order]
    return words.text[at], at, hashed

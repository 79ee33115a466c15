"""Split whole texts into words and hash them, a block of texts at a time.

The functions work on the UTF-8 bytes of an Arrow string column with numpy, so
a task handles tens of megabytes a second without a Python loop over words.
Blocks hold a bounded number of bytes; a longer text forms a block of its own.
White space is the six ASCII characters ``[\\x20\\x09-\\x0D]``.

Hashes have 64 bits.  They do not depend on the process, the block or the
place in the text, so equal words and equal word sequences meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEQUENCE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (unsigned, wraps around)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODE_AS_IS = _BYTE_CODE
_CODE_LOWER = _BYTE_CODE[_LOWER]
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else _BASE_INVERSE
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``first`` has one entry more than there are texts: the words of text ``i``
    are ``first[i]:first[i + 1]``.  ``start`` and ``end`` are byte positions in
    ``data``, the joined bytes of the block.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For every word the number of its text within the block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, byte bounds per text) for blocks of whole texts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + BLOCK_TEXTS, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    """Words of texts that lie one after another in ``data``; ``lower`` folds A-Z before hashing."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1 : n + 1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, start, end, lower)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), hashes)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes ``start:end`` of each span, from running sums over all bytes."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CODE_LOWER if lower else _CODE_AS_IS)[data] * _power("up", n), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", n + 1)[start])


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, by joining runs of doubled length."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    part, done, todo, run, step = None, 0, length, hashes, 1
    while todo:
        if todo & 1:
            # run covers the next `step` entries after the `done` ones joined so far
            if part is None:
                part = run
            else:
                size = len(hashes) - done - step + 1
                part = part[:size] + run[done : done + size] * np.uint64(pow(_SEQUENCE, done, 1 << 64))
            done += step
        todo >>= 1
        if todo:
            size = len(hashes) - 2 * step + 1
            run = run[:size] + run[step : step + size] * np.uint64(pow(_SEQUENCE, step, 1 << 64))
            step *= 2
    return mix(part + np.uint64(length))


def whole_runs(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` words that stay within one text, and the text of each."""
    per_text = np.maximum(np.diff(first) - length + 1, 0)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    before = np.cumsum(per_text) - per_text
    return np.arange(per_text.sum()) - np.repeat(before, per_text) + first[:-1][owner], owner


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word runs of all texts as (text, hash), repeated ones too.

    A text with fewer than ``length`` words has its whole word sequence as its
    only run; a text without words has none.
    """
    at, owner = whole_runs(words.first, length)
    hashes = sequences(words.hashes, length)[at] if len(at) else np.zeros(0, dtype=np.uint64)
    counts = words.counts()
    for short in range(1, length):
        texts = np.flatnonzero(counts == short)
        if len(texts):
            hashes = np.concatenate([hashes, sequences(words.hashes, short)[words.first[texts]]])
            owner = np.concatenate([owner, texts])
    return owner, hashes


def distinct_per_text(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, code) pairs, sorted by both."""
    order = np.argsort(codes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    owner, codes = owner[order], codes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1])
    return owner[new], codes[new]

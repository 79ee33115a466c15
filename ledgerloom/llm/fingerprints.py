"""Similarity digests of whole texts from their improbable features.

Every window of ``WINDOW`` bytes has an entropy.  Windows whose entropy is rare
in the corpus are telling; a window is selected if it is the rarest one of its
neighbourhood often enough.  Hashes of the selected windows go into a chain of
Bloom filters of fixed size, in order of position.  Two digests are compared
filter by filter: bits they share beyond chance, as a share of the most they
could share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerloom.llm.text import byte_blocks, span_hashes
from ledgerloom.llm.workers import frees_memory

WINDOW = 32
OFTEN = 8
LEVELS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 160
PROBES = 5

_counts = np.arange(WINDOW + 2, dtype=np.float64)
_STEP = np.rint(np.diff(_counts * np.log2(np.maximum(_counts, 1))) * 2**20).astype(np.int64)
_FULL = int(np.rint(WINDOW * np.log2(WINDOW) * 2**20))
_BITS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of the bytes, from 0 (one byte repeated) to ``LEVELS``.

    Moving a window on by one byte changes two counts.  How often the leaving
    and the entering byte occur in the window follows from comparing the data
    with itself, shifted by up to a window's length.
    """
    ahead = np.zeros(len(data), dtype=np.uint8)
    behind = np.zeros(len(data), dtype=np.uint8)
    for shift in range(1, WINDOW):
        same = (data[:-shift] == data[shift:]).view(np.uint8)
        ahead[:-shift] += same
        behind[shift:] += same
    first = np.bincount(data[:WINDOW], minlength=256)
    together = np.empty(len(data) - WINDOW + 1, dtype=np.int64)
    together[0] = sum(int(_STEP[:c].sum()) for c in first)
    together[1:] = _STEP[behind[WINDOW:]] - _STEP[ahead[: len(data) - WINDOW]]
    np.cumsum(together, out=together)
    return ((_FULL - together) * LEVELS // _FULL).clip(0, LEVELS)


def _windows(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which windows lie within one text."""
    inside = np.ones(max(n - WINDOW + 1, 0), dtype=bool)
    for cut in bounds[1:-1].tolist():
        inside[max(cut - WINDOW + 1, 0) : cut] = False
    return inside


def entropy_ranks(documents: DataFrame) -> np.ndarray:
    """Rank of every entropy level over all windows of all texts; the rarest level has rank 0."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in byte_blocks(batch.column(0)):
                if len(data) >= WINDOW:
                    levels = entropy_levels(data)[_windows(bounds, len(data))]
                    total += np.bincount(levels, minlength=LEVELS + 1)
        level = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(total[level])], names=["level", "n"])

    rows = documents.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    total = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in rows.collect():
        total[row.level] = row.n
    ranks = np.empty(LEVELS + 1, dtype=np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), total))] = np.arange(LEVELS + 1)
    return ranks


def _selected(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Start bytes of the selected windows, ascending."""
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    inside = _windows(bounds, len(data))
    place = np.arange(len(inside))
    rarest = np.where(inside, ranks[entropy_levels(data)] << 40 | place, np.iinfo(np.int64).max)
    rarest = np.concatenate([rarest, np.full(WINDOW, np.iinfo(np.int64).max)])
    width = 1
    while width < WINDOW:
        rarest = np.minimum(rarest[:-width], rarest[width:])
        width *= 2
    rarest = rarest[: len(inside)]
    # a neighbourhood is WINDOW windows of one text, or all of a text that has fewer
    sizes = np.diff(bounds)
    texts = np.flatnonzero(sizes >= WINDOW)
    begins, windows = bounds[texts], sizes[texts] - WINDOW + 1
    places = np.maximum(windows - WINDOW + 1, 1)
    starts = np.arange(places.sum()) + np.repeat(begins - (np.cumsum(places) - places), places)
    wins = np.bincount(rarest[starts] & ((1 << 40) - 1), minlength=len(inside))
    chosen = wins >= OFTEN
    # the rarest window of a short text may have few neighbourhoods to win
    chosen[rarest[begins] & ((1 << 40) - 1)] = True
    return np.flatnonzero(chosen)


def digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """Joined Bloom filters of each text; no bytes for a null or empty text."""
    found = []
    for _, _, data, bounds in byte_blocks(texts):
        at = _selected(data, bounds, ranks)
        hashes = span_hashes(data, at, at + WINDOW)
        first = np.searchsorted(at, bounds)
        raw = None
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            own = hashes[a:b]
            if a == b:
                if bounds[i] == bounds[i + 1]:
                    found.append(b"")
                    continue
                raw = raw or data.tobytes()
                whole = hashlib.blake2b(raw[bounds[i] : bounds[i + 1]], digest_size=8).digest()
                own = np.frombuffer(whole, dtype=np.uint64)
            filters = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
            number = np.arange(len(own)) // FILTER_FEATURES
            for probe in range(PROBES):
                filters[number, (own >> np.uint64(11 * probe)) & np.uint64(FILTER_BITS - 1)] = True
            found.append(np.packbits(filters).tobytes())
    return found


def likeness(a: bytes, b: bytes) -> float:
    """Likeness of two digests from 0 to 1.

    Each filter of the shorter chain takes its best partner in the other one;
    the results are averaged by the number of bits set.  Two empty digests are
    alike, an empty one and another are not.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = (np.frombuffer(x, dtype=np.uint8).reshape(-1, FILTER_BITS // 8) for x in sorted((a, b), key=len))
    sizes, others = (_BITS[x].sum(axis=1, dtype=np.int64) for x in (short, long))
    total = 0.0
    for filter_, size in zip(short, sizes):
        shared = _BITS[long & filter_].sum(axis=1, dtype=np.int64)
        chance = size * others / FILTER_BITS
        most = np.minimum(size, others)
        total += size * float(np.max((shared - chance) / np.maximum(most - chance, 1e-9)).clip(0, 1))
    return total / float(sizes.sum())


def to_text(digest: bytes) -> str:
    return base64.b64encode(digest).decode()


def fingerprint(documents: DataFrame, ranks: np.ndarray, versions: list[str] | None = None) -> DataFrame:
    """``fingerprint`` of every whole ``text``, as base64, in place of the text.

    ``versions`` names other text columns of the same row.  Each is replaced by
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to ``text``.  Equal
    texts have equal fingerprints; a null or empty text has an empty one.  All
    other columns stay as they are, and so do repeated rows; a column with the name
    of a result gives way to it.
    """
    texts = ["text", *(versions or [])]
    results = {"fingerprint", *(f"{name}_fingerprint" for name in texts[1:]), *(f"near_{name}" for name in texts[1:])}
    others = [field for field in documents.schema if field.name not in {*texts, *results}]
    schema = StructType([*others, StructField("fingerprint", StringType())])
    for name in texts[1:]:
        schema = schema.add(f"{name}_fingerprint", StringType()).add(f"near_{name}", DoubleType())

    @frees_memory
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *rest = (digests(batch.column(i), ranks) for i in range(len(texts)))
            columns = [*batch.columns[len(texts) :], pa.array(map(to_text, own), pa.string())]
            for other in rest:
                columns.append(pa.array(map(to_text, other), pa.string()))
                columns.append(pa.array(map(likeness, own, other), pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(*texts, *(field.name for field in others)).mapInArrow(digest, schema)

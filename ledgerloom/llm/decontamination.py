"""Find benchmark items that leaked into documents.

A document is looked at through windows as long as each item.  Only windows
around word shingles that some item holds can be similar, so only they get a
SimHash fingerprint.  The fingerprints of the items lie in one table per
``BLOCK`` bits: two fingerprints within ``RADIUS`` bits differ by at most one
bit in at least one block, so looking up each block and its one-bit neighbours
finds all of them.  The exact similarity of the weighted shingles then decides.

The benchmark is read in slices of bounded size and each slice goes to all
tasks, so the benchmark may have any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import byte_blocks, mix, sequences, split_words
from ledgerloom.llm.workers import frees_memory

BITS = 128
BLOCK = 8
RADIUS = 2 * (BITS // BLOCK) - 1
SLICE_ITEMS = 5_000


def weighted_shingles(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words with how often they occur; fewer words form one run."""
    hashes = sequences(words, min(length, len(words))) if len(words) else words
    return np.unique(hashes, return_counts=True)


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fingerprint of ``BITS`` bits, one byte per block."""
    codes = np.stack([shingles, *(mix(shingles + np.uint64(k)) for k in range(1, BITS // 64))], axis=1)
    bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1).astype(np.int64)
    return np.packbits(weights @ (2 * bits - 1) > 0)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


class ItemIndex:
    """Fingerprints and shingles of a slice of the benchmark."""

    def __init__(self, items: list[tuple[int, str]], length: int):
        self.length = length
        self.ids, self.sizes, self.shingles = [], [], []
        seeds, owners, places = [], [], []
        for item_id, text in items:
            _, _, data, bounds = next(byte_blocks(pa.array([text or ""])))
            words = split_words(data, bounds, lower=True).hashes
            if len(words):
                run = sequences(words, min(length, len(words)))
                seeds.append(run)
                owners.append(np.full(len(run), len(self.ids)))
                places.append(np.arange(len(run)))
                self.ids.append(item_id)
                self.sizes.append(len(words))
                self.shingles.append(weighted_shingles(words, length))
        if not self.ids:
            return
        # seeds are grouped by their length, as short items have shorter ones
        self.lengths = sorted({min(length, n) for n in self.sizes})
        seed, owner, place = map(np.concatenate, (seeds, owners, places))
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner, self.place = seed[order], owner[order], place[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.seed >> np.uint64(44)] = True
        self.prints = np.array([simhash(*s) for s in self.shingles])
        self.near = np.zeros((BITS // BLOCK, 1 << BLOCK, len(self.ids)), dtype=bool)
        for block in range(BITS // BLOCK):
            value = self.prints[:, block]
            for flip in [0, *(1 << bit for bit in range(BLOCK))]:
                self.near[block, value ^ flip, np.arange(len(self.ids))] = True

    def within_radius(self, print_: np.ndarray) -> np.ndarray:
        """Items whose fingerprints differ in at most ``RADIUS`` bits."""
        found = np.flatnonzero(self.near[np.arange(len(print_)), print_].any(axis=0))
        return found[np.bitwise_count(self.prints[found] ^ print_).sum(axis=1) <= RADIUS]

    def windows(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, start, size) of item-sized windows that hold a shingle of the item where the item has it."""
        found = []
        for length in self.lengths:
            run = sequences(hashes, length)
            at = np.flatnonzero(self.maybe[run >> np.uint64(44)])
            low, high = np.searchsorted(self.seed, run[at]), np.searchsorted(self.seed, run[at], side="right")
            times = high - low
            at, low = np.repeat(at, times), np.repeat(low, times)
            entry = low + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            text = np.searchsorted(first, at, side="right") - 1
            size = np.array(self.sizes)[self.owner[entry]]
            start = np.clip(at - self.place[entry], first[text], np.maximum(first[text + 1] - size, first[text]))
            found.append(np.stack([text, start, np.minimum(size, first[text + 1] - start)], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, hashes: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity): the best window of each item in each text."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, start, size in self.windows(hashes, first).tolist():
            own = weighted_shingles(hashes[start : start + size], self.length)
            for item in self.within_radius(simhash(*own)).tolist():
                alike = similarity(own, self.shingles[item])
                if alike >= least and alike > best.get((text, item), (0.0,))[0]:
                    best[text, item] = (alike, start - int(first[text]), size)
        for (text, item), (alike, start, size) in best.items():
            yield text, self.ids[item], start, size, alike


LEAKS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def find_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 5, least_similarity: float = 0.8) -> DataFrame:
    """Benchmark items of ``(item_id, text)`` that occur in documents of ``(doc_id, text)``.

    One row per document and item, with the place of the most similar window and
    its similarity over shingles of ``length`` words with A-Z in lower case.
    Null and empty texts on either side match nothing.  Repeated documents are
    each reported; of repeated items too.  Empty tables give no rows; other
    columns are ignored.
    """

    def search(items: list[tuple[int, str]]):
        @frees_memory
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, length)
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for row, _, data, bounds in byte_blocks(batch.column(1)) if index.ids else ():
                    words = split_words(data, bounds, lower=True)
                    rows += [(ids[row + t], *leak) for t, *leak in index.leaks(words.hashes, words.first, least_similarity)]
                columns = list(zip(*rows)) if rows else [()] * 5
                types = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in LEAKS.split(", ")]
                )

        return find

    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    slices = math.ceil(benchmark.count() / SLICE_ITEMS) or 1
    found = []
    for part in range(slices):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        found.append(documents.select("doc_id", "text").mapInArrow(search([tuple(i) for i in items]), LEAKS))
    return reduce(DataFrame.union, found)

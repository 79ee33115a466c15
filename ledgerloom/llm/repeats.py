"""Remove long passages that occur earlier in the corpus.

A window of ``length`` words is a repeat if an earlier document, or an earlier
place of the same one, holds the same words.  Repeats are found by seed and
extend:

1. Winnowing picks the smallest hash of ``SEED`` words in every window as its
   seed, so equal windows have the same seed at the same place.  Only the seeds
   of a document are exchanged, and each learns whether it recurs elsewhere.
2. Documents extend their recurring seeds both ways, as far as a window around
   the seed can reach, and exchange these windows.  Overlapping repeated windows
   add up to maximal repeats.

Every task settles first what repeats within its own documents.  Only the first
holder of each window goes on, so a passage that a third of all documents share
sends a row per task, not per document.  Windows around very frequent seeds are
dealt out by their own hashes, which brings equal ones together as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import byte_blocks, mix, sequences, split_words, whole_runs
from ledgerloom.llm.workers import frees_memory

SEED = 8
GROUP_CHARS = 12_000_000
SLICE_BYTES = 6_000_000
# Windows around seeds that recur at more places than this are dealt out by window.
FREQUENT = 15_000


def row_key() -> Column:
    """Identifies a row of a table whose ids may repeat."""
    return F.xxhash64("doc_id", "text")


def _anchors(seeds: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """For every window start the place of the smallest of its ``width`` seeds, the first one if equal."""
    best, place, done = seeds, np.arange(len(seeds)), 1
    while done < width:
        step = min(done, width - done)
        size = len(best) - step
        later = best[step:] < best[:size]
        best, place = np.where(later, best[step:], best[:size]), np.where(later, place[step:], place[:size])
        done += step
    return place[at]


def _firsts(keys: np.ndarray, order: list[np.ndarray]) -> np.ndarray:
    """Marks the first entry of every key by ``order`` (most important first), and entries equal to it."""
    by = np.lexsort([*order[::-1], keys])
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[by[1:]] != keys[by[:-1]]
    leader = by[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    first = np.ones(len(keys), dtype=bool)
    first[by] = np.logical_and.reduce([part[by] == part[leader] for part in order])
    return first


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal ``keys``."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    begin = np.flatnonzero(new)
    return begin, np.append(begin[1:], len(keys)) if len(keys) else begin


def _per_key(keys: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Every key once, with the bytes of all its values."""
    by = np.argsort(keys, kind="stable")
    keys, values = keys[by], values[by]
    begin, _ = _groups(keys)
    width = values.nbytes // len(values) if len(values) else 0
    ends = (np.append(begin, len(keys)) * width).astype("<i4")
    return pa.array(keys[begin], pa.int64()), pa.Array.from_buffers(
        pa.binary(), len(begin), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())]
    )


def _spans(keys: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Every key once, with first and last starts of consecutive windows, for removed windows in any order."""
    by = np.lexsort((starts, keys))
    keys, starts = keys[by], starts[by]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(keys)) - 1 if len(begin) else begin
    return _per_key(keys[begin], np.stack([starts[begin], starts[end]], axis=1).astype("<i4"))


def _batch_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, hash, hash of the seed and place of the seed for every window of a batch."""
    found, seed = [], min(SEED, length)
    for row, _, data, bounds in byte_blocks(texts):
        words = split_words(data, bounds, lower=False)
        at, owner = whole_runs(words.first, length)
        if len(at):
            seeds = sequences(words.hashes, seed)
            place, before = _anchors(seeds, at, length - seed + 1), words.first[owner]
            found.append((owner + row, at - before, sequences(words.hashes, length)[at], seeds[place], place - before))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.int64))
    return tuple(np.concatenate(part) for part in zip(*found))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of whole rows with a bounded size of text."""
    for batch in batches:
        for row, end, _, _ in byte_blocks(batch.column(2), SLICE_BYTES):
            yield batch.slice(row, end - row)


# What tasks send each other: the settled repeats of a row (key, spans), or hashes with their owners.
_SENT = pa.schema([
    ("part", pa.int32()), ("key", pa.int64()), ("spans", pa.binary()), ("owners", pa.binary()), ("hashes", pa.binary()),
])
_SENT_DDL = "part int, key long, spans binary, owners binary, hashes binary"
_PLACE = np.dtype([("key", "<i8"), ("place", "<i4")])
_RUN = np.dtype([("doc", "<i8"), ("key", "<i8"), ("start", "<i4"), ("n", "<i4")])


def _settled(keys: pa.Array, spans: pa.Array, parts: int) -> pa.RecordBatch:
    part = pa.array((keys.to_numpy(zero_copy_only=False) % parts).astype(np.int32))
    none = pa.nulls(len(keys), pa.binary())
    return pa.RecordBatch.from_arrays([part, keys, spans, none, none], schema=_SENT)


def _dealt(of_owner: np.ndarray, owners: np.ndarray, of_hash: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per part with its owners and hashes; both keep their order."""
    part, owners = _per_key(of_owner, owners)
    _, hashes = _per_key(of_hash, hashes)
    none = pa.nulls(len(part))
    return pa.RecordBatch.from_arrays(
        [part.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.binary()), owners, hashes], schema=_SENT
    )


def _ask(length: int, parts: int):
    """Settle repeats within each slice and send the seeds of what is left."""

    @frees_memory
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            doc, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            row, start, window, seed, place = _batch_windows(batch.column(2), length)
            first = _firsts(window, [doc[row], key[row], start])
            yield _settled(*_spans(key[row[~first]], start[~first]), parts)
            row, seed, place = row[first], seed[first], place[first]
            begin, _ = _groups(row * (1 << 32) + place)
            asks = np.zeros(len(begin), dtype=_PLACE)
            asks["key"], asks["place"] = key[row[begin]], place[begin]
            code = mix(seed[begin])
            part = (code % np.uint64(parts)).astype(np.int64)
            # half a hash is enough to ask: a chance match only sends some windows in vain
            yield _dealt(part, asks, part, (code >> np.uint64(32)).astype("<u4"))

    return ask


def _recurring(frequent: int):
    """Tell the owners of seeds that several slices hold; places of frequent ones are sent as ``-1 - place``."""

    def tell(table: pa.Table) -> pa.Table:
        asked = table.filter(pc.is_valid(table["hashes"]))
        settled = table.filter(pc.is_null(table["hashes"])).select(["key", "spans"])
        settled = settled.append_column("places", pa.nulls(len(settled), pa.binary()))
        if not len(asked):
            return settled
        hashes = [np.frombuffer(x, dtype="<u4") for x in asked["hashes"].to_pylist()]
        owners = np.concatenate([np.frombuffer(x, dtype=_PLACE) for x in asked["owners"].to_pylist()])
        piece = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
        seed = np.concatenate(hashes)
        by = np.argsort(seed, kind="stable")
        begin, end = _groups(seed[by])
        size = end - begin
        several = np.repeat(piece[by[begin]] != piece[by[end - 1]], size)
        place = owners["place"][by]
        place = np.where(np.repeat(size > frequent, size), -1 - place, place)[several]
        keys, places = _per_key(owners["key"][by][several], place.astype("<i4"))
        told = pa.table([keys, pa.nulls(len(keys), pa.binary()), places], names=settled.column_names)
        return pa.concat_tables([settled, told])

    return tell


def _extend(length: int, parts: int):
    """Send the windows around recurring seeds, after settling what repeats within each slice."""

    @frees_memory
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            spans, places = ([b"".join(x) for x in batch.column(i).to_pylist()] for i in (3, 4))
            known = pa.array([x or None for x in spans], pa.binary())
            yield _settled(batch.column(1).filter(known.is_valid()), known.drop_null(), parts)
            batch = batch.filter(pa.array([bool(x) for x in places], pa.bool_()))
            places = [x for x in places if x]
            doc, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            row, start, window, seed, place = _batch_windows(batch.column(2), length)
            told = np.frombuffer(b"".join(places), dtype="<i4").astype(np.int64)
            told_row = np.repeat(np.arange(len(places)), [len(x) // 4 for x in places]) * (1 << 32)
            at, often = row * (1 << 32) + place, told < 0
            alone = np.isin(at, (told_row - 1 - told)[often])
            recurs = alone | np.isin(at, (told_row + told)[~often])
            row, start, window, seed, alone = (x[recurs] for x in (row, start, window, seed, alone))
            first = _firsts(window, [doc[row], key[row], start])
            yield _settled(*_spans(key[row[~first]], start[~first]), parts)
            row, start, window, seed, alone = (x[first] for x in (row, start, window, seed, alone))
            # consecutive windows with one seed form a run, those of frequent seeds one each
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (seed[1:] != seed[:-1]) | (start[1:] != start[:-1] + 1) | alone[1:]
            begin = np.flatnonzero(new)
            runs = np.zeros(len(begin), dtype=_RUN)
            runs["doc"], runs["key"], runs["start"] = doc[row[begin]], key[row[begin]], start[begin]
            runs["n"] = np.diff(np.append(begin, len(row)))
            part = (mix(np.where(alone, window, seed)[begin]) % np.uint64(parts)).astype(np.int64)
            yield _dealt(part, runs, np.repeat(part, runs["n"]), window.astype("<u8"))

    return extend


_REMOVED = ["key", "spans"]


def _settle_part(table: pa.Table) -> pa.Table:
    """Repeats among the windows of all tasks that belong to one part; settled ones pass through."""
    settled = table.filter(pc.is_null(table["hashes"])).select(_REMOVED)
    table = table.filter(pc.is_valid(table["hashes"]))
    if not len(table):
        return settled
    runs = np.concatenate([np.frombuffer(x, dtype=_RUN) for x in table["owners"].to_pylist()])
    window = np.concatenate([np.frombuffer(x, dtype="<u8") for x in table["hashes"].to_pylist()])
    of = np.repeat(np.arange(len(runs)), runs["n"])
    start = runs["start"][of] + np.arange(len(of)) - np.repeat(np.cumsum(runs["n"]) - runs["n"], runs["n"])
    first = _firsts(window, [runs["doc"][of], runs["key"][of], start])
    return pa.concat_tables([settled, pa.table(list(_spans(runs["key"][of][~first], start[~first])), names=_REMOVED)])


def _remove(length: int):
    @frees_memory
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts, before, removed = batch.column(2).to_pylist(), [], [], []
            for row, _, data, bounds in byte_blocks(batch.column(1)):
                words, raw = split_words(data, bounds, lower=False), data.tobytes()
                for i, n in enumerate(words.counts().tolist()):
                    a = int(words.first[i])
                    keep = np.ones(n, dtype=bool)
                    if spans[row + i]:
                        pairs = np.frombuffer(b"".join(spans[row + i]), dtype="<i4").reshape(-1, 2)
                        change = np.zeros(n + 1, dtype=np.int64)
                        np.add.at(change, pairs[:, 0], 1)
                        np.add.at(change, pairs[:, 1] + length, -1)
                        keep = np.cumsum(change)[:n] == 0
                    at = np.flatnonzero(keep) + a
                    kept = [raw[s:e] for s, e in zip(words.start[at].tolist(), words.end[at].tolist())]
                    texts.append(b" ".join(kept))
                    before.append(n)
                    removed.append(n - len(kept))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], names=["doc_id", "text", "n_words", "n_removed"]
            )

    return remove


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word of ``(doc_id, text)`` that lies in a repeated window of ``length`` words.

    Returns ``doc_id``, ``text`` (the words that stay, joined by one space),
    ``n_words`` before removal and ``n_removed``.  Words are compared as they
    are.  Null, empty and short texts lose nothing.  The smallest ``doc_id`` keeps
    a passage, a null id before all others; rows with one id follow each other
    by a hash of their text.  Exact copies of a whole row keep or lose the same
    words.  An empty table gives no rows; other columns are ignored.
    """
    documents = documents.select("doc_id", "text", row_key().alias("key"))
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(chars / GROUP_CHARS) or 1
    doc = F.coalesce("doc_id", F.lit(-(2**63))).alias("doc")
    asked = documents.select(doc, "key", "text").mapInArrow(_ask(length, parts), _SENT_DDL)
    told = asked.groupBy("part").applyInArrow(_recurring(FREQUENT), "key long, spans binary, places binary")
    told = told.groupBy("key").agg(F.collect_list("spans").alias("spans"), F.collect_list("places").alias("places"))
    seeded = documents.join(told, "key").select(doc, "key", "text", "spans", "places")
    removed = seeded.mapInArrow(_extend(length, parts), _SENT_DDL).groupBy("part").applyInArrow(_settle_part, "key long, spans binary")
    spans = removed.groupBy("key").agg(F.collect_list("spans").alias("spans"))
    return documents.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove(length), "doc_id long, text string, n_words long, n_removed long"
    )

"""Join similar documents on their word n-grams, by vertical partitioning.

All n-grams have one global order: common ones last, by a count over the
corpus, the rest by hash.  A document is the ordered set of its n-grams.

Two sets can only be similar enough if they share one of their first n-grams,
and early enough, so documents meet at those.  Each brings its marks, the parity
of its n-grams in many small fragments of their hashes; sets differ in at least
as many n-grams as in marks.  Documents that may still be similar form clusters.  Within a cluster the n-gram order is cut into fragments: each
fragment counts the partial overlaps of all pairs by itself, and their sums
give the exact similarities.  Sizes decide which documents are compared at all.

Documents with equal sets are one class with one representative, and links come
out as a spanning forest.  A group of copies or near copies therefore never
turns into all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components, forest
from ledgerloom.llm.tables import stored
from ledgerloom.llm.text import byte_blocks, distinct_per_text, mix, shingles, split_words
from ledgerloom.llm.workers import frees_memory

SLOT_BITS = 20
RANGES = 64
PART_DOCUMENTS = 20_000
CLUSTER_GRAMS = 2_000_000
EXACT_GROUP = 2048
ROWS, COLUMNS = 256, 4096


@dataclass(frozen=True)
class Similarity:
    """At least ``percent`` per cent of the joint n-grams of ``length`` words are shared."""

    length: int
    percent: int

    def first_grams(self, size: np.ndarray) -> np.ndarray:
        """How many of a set's first n-grams hold one of any similar set."""
        return size - -(-self.percent * size // 100) + 1

    def least_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -(-self.percent * (a + b) // (100 + self.percent))

    def holds(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)


def common_levels(documents: DataFrame, length: int) -> np.ndarray:
    """How common the n-grams of each hash slot are, as powers of two beyond the usual count; most are 0."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
        for batch in batches:
            for _, _, data, bounds in byte_blocks(batch.column(0)):
                _, codes = shingles(split_words(data, bounds, lower=True), length)
                total += np.bincount(_slot(codes), minlength=len(total)).astype(np.uint32)
        parts = [part.tobytes() for part in np.split(total, RANGES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << SLOT_BITS) // RANGES, dtype=np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), dtype=np.uint32)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()])})

    schema = "part int, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(1 << SLOT_BITS, dtype=np.uint64)
    total = np.concatenate([np.frombuffer(r.counts, dtype=np.uint64) for r in sorted(rows, key=lambda r: r.part)])
    beyond = np.maximum(total.astype(np.float64) - 2 * max(float(np.median(total)), 2.0), 0)
    return np.minimum(np.ceil(np.log2(beyond + 1)), 31).astype(np.uint64)


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _gram_sets(texts: pa.Array, length: int, levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bounds, codes) per block: the ordered n-gram sets of its texts; codes sort in the global order."""
    for _, end, data, bounds in byte_blocks(texts):
        owner, codes = shingles(split_words(data, bounds, lower=True), length)
        codes = levels[_slot(codes)] << np.uint64(59) | codes >> np.uint64(5)
        owner, codes = distinct_per_text(owner, codes)
        yield np.searchsorted(owner, np.arange(len(bounds))), codes


def _mark_bits(size: np.ndarray) -> np.ndarray:
    """Marks of a set: a power of two, at least half its size."""
    return 1 << np.ceil(np.log2(np.maximum(size, 128) / 2)).astype(np.int64)


def _marks(bounds: np.ndarray, codes: np.ndarray) -> list[bytes]:
    bits = _mark_bits(np.diff(bounds))
    begin = np.cumsum(bits) - bits
    owner = np.repeat(np.arange(len(bits)), np.diff(bounds))
    place = begin[owner] + (codes.astype(np.int64) & (bits[owner] - 1))
    packed = np.packbits(np.bincount(place, minlength=int(bits.sum())).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [packed[a : a + n] for a, n in zip((begin // 8).tolist(), (bits // 8).tolist())]


def _describe(rule: Similarity, levels: np.ndarray):
    """Size, a key that equal sets share, the marks and the first n-grams of every text."""

    @frees_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, marks, firsts = [], [], [], []
            for bounds, codes in _gram_sets(batch.column(1), rule.length, levels):
                size = np.diff(bounds)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes))])
                sizes.append(size)
                keys.append(mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64)).view(np.int64))
                marks += _marks(bounds, codes)
                take = np.where(size > 0, rule.first_grams(size), 0)
                firsts += [codes[a : a + n].tobytes() for a, n in zip(bounds[:-1].tolist(), take.tolist())]
            numbers = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (sizes, keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(marks, pa.binary()), pa.array(firsts, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "marks", "first"],
            )

    return describe


_DEALT = {"gram": "<u8", "holder": "<i4", "place": "<i4", "doc": "<i8", "size": "<i4"}


def _deal(parts: int):
    """Send the first n-grams of each batch of sets to their parts, many in a row, with the documents they are of."""

    @frees_memory
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, size = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            marks = batch.column(2).to_pylist()
            grams = [np.frombuffer(x, dtype="<u8") for x in batch.column(3).to_pylist()]
            if not grams:
                continue
            n = np.fromiter(map(len, grams), dtype=np.int64, count=len(grams))
            gram, owner = np.concatenate(grams), np.repeat(np.arange(len(grams)), n)
            place = np.arange(len(gram)) - np.repeat(np.cumsum(n) - n, n)
            part = (mix(gram) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[p] : cuts[p + 1]]
                held, holder = np.unique(owner[own], return_inverse=True)
                fields = zip(_DEALT.values(), (gram[own], holder, place[own], doc[held], size[held]))
                joined = b"".join([marks[i] for i in held.tolist()])
                rows.append((p, *(x.astype(kind).tobytes() for kind, x in fields), joined))
            if rows:
                columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", *_DEALT, "marks"])

    return deal


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)


class _Marks:
    """Marks of the documents of a part, to compare many pairs at once."""

    def __init__(self, size: np.ndarray, marks: bytes):
        self.bits = _mark_bits(size)
        begin = (np.cumsum(self.bits) - self.bits) // 8
        self.row = np.zeros(len(size), dtype=np.int64)
        self.tables = {}
        data = np.frombuffer(marks, dtype=np.uint8)
        for bits in np.unique(self.bits).tolist():
            own = np.flatnonzero(self.bits == bits)
            self.row[own] = np.arange(len(own))
            self.tables[bits] = data[begin[own][:, None] + np.arange(bits // 8)]

    def least_difference(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """In how many marks two documents differ; the finer marks of the larger one are folded."""
        found = np.zeros(len(i), dtype=np.int64)
        i, j = np.where(self.bits[i] <= self.bits[j], i, j), np.where(self.bits[i] <= self.bits[j], j, i)
        for bits in np.unique(self.bits[i]).tolist():
            for times in (1, 2):
                own = np.flatnonzero((self.bits[i] == bits) & (self.bits[j] == bits * times))
                for some in np.array_split(own, len(own) * bits // (1 << 27) + 1):
                    other = self.tables[bits * times][self.row[j[some]]] if len(some) else np.zeros((0, bits * times // 8), np.uint8)
                    if times == 2:
                        other = other[:, : bits // 8] ^ other[:, bits // 8 :]
                    differ = self.tables[bits][self.row[i[some]]] ^ other
                    found[some] = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
        return found


def _may_be_similar(rule: Similarity):
    """Links between documents of one part that share a first n-gram and can be similar by size, place and marks.

    Only the components of these links matter.  In a group of more than
    ``EXACT_GROUP`` documents, neighbours by size are linked instead of the
    pairs, which joins at least as much.
    """

    def link(table: pa.Table) -> pa.Table:
        joined = {
            name: [np.frombuffer(x, dtype=kind) for x in table[name].to_pylist()] for name, kind in _DEALT.items()
        }
        before = np.cumsum([0, *map(len, joined["doc"])])
        holder = np.concatenate([h + b for h, b in zip(joined["holder"], before)])
        gram, place, doc, size = (np.concatenate(joined[name]) for name in ("gram", "place", "doc", "size"))
        marks, size = _Marks(size, b"".join(table["marks"].to_pylist())), size.astype(np.int64)
        order = np.lexsort((size[holder], gram))
        new = np.append(True, gram[order][1:] != gram[order][:-1])
        n = np.diff(np.append(np.flatnonzero(new), len(order)))
        n = np.repeat(n, n)
        order, n = order[n > 1], n[n > 1]
        gram, holder, place = gram[order], holder[order], place[order]
        left = size[holder] - place
        pairs, chained = [np.zeros(0, dtype=np.int64)], np.zeros((0, 2), dtype=np.int64)
        for step in range(1, EXACT_GROUP + 1):
            i = np.flatnonzero(gram[step:] == gram[:-step]) if step < len(gram) else np.zeros(0, np.int64)
            if not len(i):
                break
            i = i if step == 1 else i[n[i] <= EXACT_GROUP]
            a, b = holder[i], holder[i + step]
            near = 100 * size[a] >= rule.percent * size[b]
            if step == 1:
                large = near & (n[i] > EXACT_GROUP)
                chained = np.unique(np.stack([doc[a[large]], doc[b[large]]], axis=1), axis=0)
            near &= np.minimum(left[i], left[i + step]) >= rule.least_shared(size[a], size[b])
            pairs.append(np.unique(a[near] * len(doc) + b[near]))
            if step % 64 == 0:
                pairs = [np.unique(np.concatenate(pairs))]
        pairs = np.unique(np.concatenate(pairs))
        a, b = pairs // len(doc), pairs % len(doc)
        near = marks.least_difference(a, b) <= size[a] + size[b] - 2 * rule.least_shared(size[a], size[b])
        return _links(forest([*zip(doc[a[near]].tolist(), doc[b[near]].tolist()), *map(tuple, chained.tolist())]))

    return link


def _partial_overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every set of ``a`` with every set of ``b``, fragment by fragment."""
    left, right = np.concatenate(a), np.concatenate(b)
    order = np.intersect1d(left, right)
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    owners = [np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (a, b)]
    places = [np.minimum(np.searchsorted(order, x), max(len(order) - 1, 0)) for x in (left, right)]
    known = [order[p] == x if len(order) else np.zeros(len(x), bool) for p, x in zip(places, (left, right))]
    for low in range(0, len(order), COLUMNS):
        fragment = []
        for owner, place, here, sets in zip(owners, places, known, (a, b)):
            inside = here & (place >= low) & (place < low + COLUMNS)
            held = np.zeros((len(sets), min(COLUMNS, len(order) - low)), dtype=np.float32)
            held[owner[inside], place[inside] - low] = 1
            fragment.append(held)
        total += (fragment[0] @ fragment[1].T).astype(np.int64)
    return total


def similar_pairs(docs: np.ndarray, sets: list[np.ndarray], rule: Similarity) -> list[tuple[int, int]]:
    """A spanning forest of all links between the given sets."""
    size = np.array([len(s) for s in sets], dtype=np.int64)
    order = np.argsort(size, kind="stable")
    docs, size, sets = docs[order], size[order], [sets[i] for i in order]
    found: list[tuple[int, int]] = []
    for low in range(0, len(sets), ROWS):
        rows = slice(low, low + ROWS)
        for start in range(low, len(sets), ROWS):
            columns = slice(start, start + ROWS)
            if 100 * size[rows][-1] < rule.percent * size[start]:
                break
            shared = _partial_overlaps(sets[rows], sets[columns])
            i, j = np.nonzero(rule.holds(shared, size[rows][:, None], size[columns][None, :]))
            found = forest(found + [(a, b) for a, b in zip(docs[rows][i].tolist(), docs[columns][j].tolist()) if a != b])
    return found


def _compare(rule: Similarity):
    def compare(table: pa.Table) -> pa.Table:
        cluster, doc = (table[name].to_numpy() for name in ("cluster", "doc_id"))
        grams = table["grams"].to_pylist()
        order = np.argsort(cluster, kind="stable")
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            found += similar_pairs(doc[members], [np.frombuffer(grams[i], dtype="<u8") for i in members.tolist()], rule)
        return _links(found)

    return compare


def link_similar(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents of ``(doc_id, text)`` by links between similar texts.

    Two documents are linked if they share at least ``percent`` per cent of
    their distinct runs of ``length`` words, with A-Z in lower case.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to.  A text with fewer words has its word sequence as its only
    run; a null or empty text, or one of white space, is linked with nothing.
    Ids are taken to be unique: rows that share one are one document if their
    texts are equal, and else form one component.  Rows with a null id are
    returned with a null component.  An empty table gives no rows; other columns
    are ignored.
    """
    rule = Similarity(length, percent)
    documents = documents.select("doc_id", "text")
    levels = common_levels(documents, length)
    described = stored(
        documents.mapInArrow(_describe(rule, levels), "doc_id long, n_shingles long, set_key long, marks binary, first binary"),
        "gram-sets",
    )
    full = described.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("holder")), "gram-classes")
    holders = full.join(
        classes.select("set_key", F.col("holder").alias("doc_id")), ["set_key", "doc_id"], "left_semi"
    ).select("doc_id", "n_shingles", "marks", "first")
    parts = math.ceil(described.count() / PART_DOCUMENTS) or 1
    dealt = holders.mapInArrow(_deal(parts), "part int, " + ", ".join(f"{name} binary" for name in [*_DEALT, "marks"]))
    clusters = connected_components(dealt.groupBy("part").applyInArrow(_may_be_similar(rule), "a long, b long"))

    # clusters with many n-grams are cut into blocks, and every two blocks meet
    weights = clusters.join(full.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    weights = weights.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CLUSTER_GRAMS).cast("int").alias("blocks"))
    placed = stored(clusters.join(weights, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks"
    ), "gram-clusters")

    @frees_memory
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for bounds, codes in _gram_sets(batch.column(3), length, levels):
                grams += [codes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(grams, pa.binary())], names=["doc_id", "cluster", "blocks", "grams"]
            )

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != block)
    meetings = F.when(F.col("blocks") < 2, F.array(F.pmod(F.xxhash64("cluster"), F.lit(parts)).cast("string"))).otherwise(
        F.transform(others, lambda other: F.concat_ws("-", "cluster", F.least(block, other), F.greatest(block, other)))
    )
    texts = placed.join(documents, "doc_id").select("doc_id", "cluster", "blocks", "text")
    gathered = texts.mapInArrow(sets, "doc_id long, cluster long, blocks int, grams binary")
    met = gathered.select("doc_id", "cluster", "grams", F.explode(meetings).alias("meeting"))
    components = connected_components(met.groupBy("meeting").applyInArrow(_compare(rule), "a long, b long"))

    components = classes.join(components.withColumnRenamed("node", "holder"), "holder", "left").select(
        "set_key", F.coalesce("component", "holder").alias("component_id")
    )
    grouped = full.select("doc_id", "n_shingles", "set_key").join(components, "set_key")
    alone = described.where("n_shingles = 0 or doc_id is null")
    return grouped.select("doc_id", "n_shingles", "component_id").union(
        alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )

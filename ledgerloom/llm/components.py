"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored


def forest(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same components with one link per node, to the smallest node of its component."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in links:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in list(parent)]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = forest(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())))
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of every node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    around = both.join(least, "a")
    if small:
        moved = around.where("b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node that has a link ``(a, b)``.

    Links are contracted within each task first.  Then all neighbours of a node
    are linked to the smallest one, in rounds, until every component is a star;
    the rounds grow with the logarithm of the size of the components.  Each round
    is written to the shared folder.  Links from a node to itself, repeated links
    and an empty table are allowed.
    """
    links = stored(links.select("a", "b").where("a <> b").mapInArrow(_contract, "a long, b long").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_star(_star(links, small=False), small=True), "links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(centres)

"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again from the start once all
are sent.  A document finishes at a virtual time: the words its source has sent by
then, divided by the source's target.  All documents in order of this time form a
stream in which every source has its share at any point, and cutting the stream where
its budget is used up leaves each source at its target.

Running totals are added up in slices, so that neither a source that holds a third of
all documents nor the stream itself passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, value: str, within: Sequence[str], slice_of: Column, order: Sequence[str]) -> DataFrame:
    """Add ``before``, the sum of ``value`` over all earlier rows of the same group.

    ``slice_of`` cuts each group into slices that follow the same order.  Only one row
    per slice takes part in sums over a whole group.
    """
    rows = rows.withColumn("_slice", slice_of)
    inside = Window.partitionBy(*within, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*within, "_slice").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*within, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    summed = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(slices, [*within, "_slice"]).withColumn("before", F.col("_earlier") + F.col("_inside")).drop("_slice", "_earlier", "_inside")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: int) -> DataFrame:
    """(source_no, source, source_size, target) of every source: its part of ``share`` times all words.

    ``weights`` go to the sources in code-point order, from the first again after the
    last; a missing source comes last.  No target exceeds ``most_repeats`` times its
    source; what is above that goes to the others by weight.  The table has one row per
    source, so it is put in order in a single task.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    sources = by_source.withColumn("source_no", number).withColumn("weight", weight).withColumn("most", F.col("source_size") * most_repeats)
    # Sources that reach their most do so in order of most / weight.  The first one that stays below sets the level for the rest.
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * share - full) / open_weight
    levels = sources.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") < F.col("most"))
    common = F.min(F.when(F.col("below"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(everyone)["level"]
    target = F.least(F.coalesce(common * F.col("weight"), F.col("most").cast("double")), F.col("most").cast("double"))
    return levels.select("source_no", "source", "source_size", "documents", target.alias("target"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """(row, doc_id, source, size), stored: the number of words of every document; null and empty texts have none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "sizes")


def mix_sources(sizes: DataFrame, targets: DataFrame, most_repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mixed stream: (row, doc_id, source_no, repeat, finish, taken, position), in order of virtual finish time.

    ``sizes`` comes from ``document_sizes`` and ``targets`` from ``source_targets``.  A
    document comes up to ``most_repeats`` times.  Documents that are still being sent
    when the budget is used up are taken in part.  ``position`` counts the words ahead
    in the stream.  The order depends on ids, sizes and ``seed`` alone, so reruns agree;
    equal rows are interchangeable.
    """
    slices = int(sizes.count() ** 0.5) + 1
    shuffled = sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).drop("source")
    shuffled = shuffled.withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
    # the upper half of the hash decides the slice, so slices follow the order of the whole hash
    upper = F.call_function("shiftright", F.col("place"), F.lit(32)) + (1 << 31)
    sent = running_total(shuffled, "size", ["source_no"], F.floor(upper * slices / (1 << 32)), ["place", "doc_id", "size", "row"])
    sent = sent.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    begin = F.col("repeat") * F.col("source_size") + F.col("before")
    # virtual time 1 is where all sources together have sent the budget
    taken = F.least(F.round("target").cast("long") - begin, F.col("size"))
    queue = sent.withColumn("taken", taken).withColumn("finish", (begin + F.col("size")) / F.col("target")).drop("before").where("taken > 0")
    stream = running_total(
        queue, "taken", [], F.floor(F.least("finish", F.lit(1.0)) * slices), ["finish", "source_no", "place", "doc_id", "size", "row"])
    return stream.select("row", "doc_id", "source_no", "repeat", "finish", "taken", F.col("before").alias("position")).orderBy("finish", "position")


def taken_per_document(documents: DataFrame, weights: Sequence[float], share: float, most_repeats: int) -> DataFrame:
    """How many words of every document the mix takes, with where the document first stands in it.

    One row per row of ``documents`` (doc_id, text, source); documents that the mix
    leaves out have 0 taken words and no position.
    """
    sizes = document_sizes(documents)
    targets = stored(source_targets(sizes, weights, share, most_repeats), "targets")
    mix = mix_sources(sizes, targets, most_repeats).groupBy("row").agg(F.sum("taken").alias("taken"), F.min("position").alias("position"))
    rows = sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).join(mix, "row", "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position")

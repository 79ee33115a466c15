"""Drop lines that earlier documents already hold, with an index of sorted runs.

The index keeps the hashes of all lines seen so far in runs, Parquet tables
sorted by hash.  Each new batch of documents is anti-joined with the runs by
merge joins: lines that a run holds are dropped, and the hashes that are new
form a run of the lowest level.  When a level has ``fan_in`` runs, they are
merged into one run of the next level, so there are few runs at any time and
a hash is rewritten only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """Lines between line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column, min_chars: int) -> Column:
    """64-bit hash of a line without outer white space and with A-Z in lower case; null for shorter lines."""
    key = F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


class LineIndex:
    """Hashes of all lines of the batches so far, in levelled sorted runs."""

    def __init__(self, spark: SparkSession, fan_in: int = 4):
        self.spark, self.fan_in = spark, fan_in
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, hashes: DataFrame) -> None:
        """Add hashes that no run holds as a run, and compact levels that are full."""
        run, level = hashes, 0
        while True:
            run = stored(run.repartition("line_hash").sortWithinPartitions("line_hash"), "line-run")
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            run = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            level += 1

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Rows whose ``line_hash`` is in no run."""
        return reduce(lambda left, run: left.join(run.hint("merge"), "line_hash", "left_anti"), self.runs(), hashes)

    def first_holders(self, lines: DataFrame) -> DataFrame:
        """Take in one batch of ``(line_hash, doc_id)`` and return its new hashes with the smallest document."""
        batch = lines.groupBy("line_hash").agg(F.min("doc_id").alias("holder"))
        new = stored(self.unseen(batch), "line-batch")
        self.add(new.select("line_hash"))
        return new


def dedup_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4, carry: str | None = None) -> DataFrame:
    """Keep a repeated line only in the smallest ``doc_id`` that holds it.

    Returns ``doc_id``, ``text`` (the lines that stay, joined by line feeds),
    ``n_lines`` before dropping and ``n_dropped``.  Two lines are equal if they
    agree without outer white space and with A-Z in lower case.  Shorter lines
    than ``min_chars`` always stay, and so do repeats within the holder.  A
    null or empty text is one empty line.  Rows with a repeated ``doc_id`` count
    as one document and are each returned; a null ``doc_id`` comes before all
    others.  An empty table gives no rows; other columns are ignored, but for the
    one named by ``carry``, which is returned last.

    The documents go through the index in ``batches`` ranges of ``doc_id``, in
    ascending order, as daily loads would.
    """
    documents = documents.select("doc_id", "text", (F.col(carry) if carry else F.lit(None)).alias("carried"))
    keys = F.transform(lines_of(F.col("text")), lambda line: line_key(line, min_chars))
    lowest = -(2**63)
    order = F.coalesce("doc_id", F.lit(lowest))
    lines = stored(
        documents.select(order.alias("doc_id"), F.posexplode(keys).alias("line", "line_hash")).where(
            "line_hash is not null"
        ),
        "line-hashes",
    )
    bounds = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    bounds = sorted({int(b) for b in bounds})
    index, holders = LineIndex(documents.sparkSession), []
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = lines.select("line_hash", "doc_id")
        batch = batch.where(F.col("doc_id") > low) if low is not None else batch
        batch = batch.where(F.col("doc_id") <= high) if high is not None else batch
        holders.append(index.first_holders(batch))
    dropped = (
        lines.join(reduce(DataFrame.union, holders), "line_hash")
        .where("doc_id <> holder")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped"))
        .withColumnRenamed("doc_id", "order")
    )
    marked = documents.withColumn("order", order).join(dropped, "order", "left")
    kept = marked.select(
        "doc_id",
        F.coalesce(kept_text("text", "dropped"), F.col("text"), F.lit("")).alias("text"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        "carried",
    )
    return kept.withColumnRenamed("carried", carry) if carry else kept.drop("carried")


def kept_text(text: str, dropped: str) -> Column:
    """Lines whose number is not in ``dropped``, joined by line feeds; null without dropped lines."""
    lines = lines_of(F.col(text))
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

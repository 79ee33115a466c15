"""Judge page captures by the URL lists that were in force when each was fetched.

List entries are dated: a domain or path prefix is put on a list one day and
taken off another.  They become validity intervals, and every capture is
judged against the entries whose interval holds its fetch time, not against
today's list.

A capture can only match entries for its host, a parent domain of it, or such a
name with the first parts of its path.  It looks those few names up by plain
equality, so there is no pattern matching against the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Intervals from dated changes ``(pattern, category, listed_at, listed)``.

    ``listed`` is true if the pattern joins the category at that time and false
    if it leaves.  An entry counts from ``valid_from`` up to, not including,
    ``valid_to``, which is null while it is in force.  Of changes at the same
    time, leaving wins.  Repeated changes and rows with a null in any column
    change nothing.
    """
    clean = entries.select(
        F.lower(F.rtrim(F.col("pattern"), F.lit("/"))).alias("pattern"), "category", "listed_at", "listed"
    ).dropna()
    changes = clean.groupBy("pattern", "category", "listed_at").agg(F.min("listed").alias("listed"))
    turn = Window.partitionBy("pattern", "category").orderBy("listed_at")
    return (
        changes.withColumn("before", F.lag("listed", 1, False).over(turn))
        .where("listed <> before")
        .withColumn("valid_to", F.lead("listed_at").over(turn))
        .where("listed")
        .select("pattern", "category", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; empty if there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.rtrim(F.lower(found), F.lit("."))


def names(url: Column, path_parts: int) -> Column:
    """The patterns that can match a URL: its host and parent domains, each with up to ``path_parts`` parts of path."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    parts = F.filter(F.split(F.lower(path), "/"), lambda part: part != "")
    depths = F.sequence(F.lit(0), F.least(F.size(parts), F.lit(path_parts)))
    paths = F.transform(depths, lambda n: F.concat_ws("/", F.lit(""), F.slice(parts, 1, n)))
    paths = F.transform(paths, lambda p: F.rtrim(p, F.lit("/")))
    joined = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p))))
    return F.when(host(url) != "", F.array_distinct(joined)).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture ``(page_id, url, fetched_at)`` was listed when it was fetched.

    Returns those columns with ``blocked``, the ``categories`` in force, sorted,
    and the longest matching ``pattern``, the first by name of equal ones.  A
    capture without a host or a fetch time is not blocked.  Every row of
    ``captures`` is returned, repeated ones too; other columns are ignored.

    Captures of one host on one day share their look-up: hosts and days are
    grouped before the join, so a host with very many pages adds a row a day and
    path.  Spark splits what is still uneven.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    # no look-up goes deeper than the deepest entry
    depth = F.size(F.split(F.rtrim(F.col("pattern"), F.lit("/")), "/")) - 1
    path_parts = entries.where("pattern is not null").agg(F.max(depth)).first()[0] or 0
    keyed = captures.withColumn("names", names(F.col("url"), path_parts))
    asked = (
        keyed.where("fetched_at is not null")
        .select("fetched_at", F.explode("names").alias("pattern"))
        .distinct()
    )
    rules = validity(entries)
    matched = asked.join(rules, "pattern").where(
        (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    active = matched.groupBy("pattern", "fetched_at").agg(F.array_sort(F.collect_set("category")).alias("found"))
    verdicts = (
        keyed.select("url", "fetched_at", F.explode("names").alias("pattern"))
        .distinct()
        .join(active, ["pattern", "fetched_at"])
        .groupBy("url", "fetched_at")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("categories"),
            F.min(F.struct(-F.length("pattern"), "pattern")).getField("pattern").alias("pattern"),
        )
    )
    return captures.join(verdicts, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("pattern").isNotNull().alias("blocked"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        "pattern",
    )

"""Running totals that stay parallel on hot series and move each row once.

A running balance per account series is a window sum partitioned by the
series.  Spark runs each window partition in one task and adaptive execution
does not split them, so the receivable account, which takes a leg for every
invoice line, would put a large share of the ledger into a single task.

The total is therefore assembled from two bounded windows:

1. across days: totals of each (series, date), ordered by date, give the
   balance before each day;
2. within a day: that balance opens the day as a row of its own, and the rows
   of one (series, date) are added to it in their order.

Each window partition is bounded by days in the ledger and by one day's rows
of one series.  Opening rows travel in the same shuffle as the day's rows, so
no wide row moves a second time for a join.  NULL amounts are ignored as in an
ordinary window sum, and the total stays NULL until the first non-NULL amount.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.session import stored


def _partial_type(dtype) -> object:
    """Type of partial sums: wide enough, yet the sum of two stays within 38 digits.

    Adding two decimals whose precision would exceed 38 makes Spark drop
    digits of scale, so partial sums are held at 37 digits.
    """
    if isinstance(dtype, DecimalType):
        return DecimalType(37, dtype.scale)
    return dtype


def null_add(a: Column, b: Column) -> Column:
    """a + b treating NULL as absent; NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on equal keys, where NULL equals NULL; keys are kept once."""
    renamed = right.select(*[F.col(k).alias(f"_r{k}") if k in keys else F.col(k) for k in right.columns])
    on = [left[k].eqNullSafe(renamed[f"_r{k}"]) for k in keys]
    return left.join(renamed, on, "inner").drop(*[f"_r{k}" for k in keys])


def running_totals(
    df: DataFrame,
    *,
    series: Sequence[str],
    day: str,
    document: Column,
    within_order: Sequence[Column],
    values: dict[str, tuple[str, object]],
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add running totals of ``values`` ({out: (input column, type)}) per series.

    Rows are ordered by ``day``, then ``document`` (ascending), then
    ``within_order``.  Series columns, day and document may be NULL; NULL is a
    group of its own and comes first, so no row is lost.

    ``derive`` adds columns that follow from a row alone and keeps all others.
    It is applied after the shuffle, so that only ``df``'s own columns are moved.
    The rows come out in ranges of days, so a table partitioned by month can be
    written from them without another shuffle.  The balances that open the days are
    stored at once (runs one job), so a part of the days can be read without
    those before it.  The input is read several times and should be cheap to
    read, such as a written table.
    """
    part = {out: _partial_type(dtype) for out, (_, dtype) in values.items()}
    days = derive(df).groupBy(*series, day).agg(
        *[F.sum(src).cast(part[out]).alias(f"_day_{out}") for out, (src, _) in values.items()]
    )
    earlier = Window.partitionBy(*series).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    openings = stored(days.select(
        *series, day, F.lit(True).alias("_opens"),
        *[F.sum(f"_day_{out}").over(earlier).cast(part[out]).alias(f"_open_{out}") for out in values],
    ), "openings")
    # an explicit shuffle, since Spark would compute derived columns before one that it adds for the window
    rows = derive(df.unionByName(openings, allowMissingColumns=True).repartitionByRange(day, *series))
    so_far = Window.partitionBy(*series, day).orderBy(F.col("_opens").asc_nulls_last(), document, *within_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = rows.select(
        "*",
        *[F.first(f"_open_{out}").over(so_far).alias(f"_before_{out}") for out in values],
        *[F.sum(src).over(so_far).cast(part[out]).alias(f"_in_{out}") for out, (src, _) in values.items()],
    ).where(F.col("_opens").isNull())
    for out, (_, dtype) in values.items():
        totals = totals.withColumn(out, null_add(F.col(f"_before_{out}"), F.col(f"_in_{out}")).cast(dtype))
    return totals.drop("_opens", *[f"{c}_{out}" for c in ("_open", "_before", "_in") for out in values])

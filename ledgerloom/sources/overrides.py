"""User override tables for statement ordinals and cash-flow types.

An override table is a small CSV kept by the finance team.  Each row fills
one match column (account_number, account_sub_type, account_type or
account_class) and gives the ordinal (and, for cash flow, the type) that
accounts matching it take.  It is read with its declared schema, and two rows
with the same match column and value are rejected, because either choice
would be a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Match columns, most specific first.
MATCH_COLUMNS = ("account_number", "account_sub_type", "account_type", "account_class")

ORDINAL_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("account_class", StringType()),
        StructField("account_type", StringType()),
        StructField("account_sub_type", StringType()),
        StructField("account_number", StringType()),
        StructField("ordinal", IntegerType()),
    ]
)

CASH_FLOW_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("account_class", StringType()),
        StructField("account_type", StringType()),
        StructField("account_sub_type", StringType()),
        StructField("account_number", StringType()),
        StructField("cash_flow_type", StringType()),
        StructField("ordinal", IntegerType()),
    ]
)


class DuplicateOverride(ValueError):
    """Two override rows claim the same match column and value."""


def read_overrides(spark: SparkSession, path: str, cash_flow: bool = False) -> DataFrame:
    """Read an override CSV (with header) by its declared schema and validate its keys."""
    schema = CASH_FLOW_SCHEMA if cash_flow else ORDINAL_SCHEMA
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    ensure_unique_overrides(df)
    return df


def duplicate_override_keys(overrides: DataFrame) -> DataFrame:
    """(match_column, match_value, rows) for every key claimed more than once."""
    stacked = overrides.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("match_column"), F.col(c).alias("match_value")) for c in MATCH_COLUMNS])
        )
    ).where(F.col("match_value").isNotNull())
    counted = stacked.groupBy("match_column", "match_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > 1)


def ensure_unique_overrides(overrides: DataFrame) -> None:
    """Raise ``DuplicateOverride`` when a match key occurs twice.

    Runs one small job over the override table and brings back at most a few
    offending keys for the error message.
    """
    dups = duplicate_override_keys(overrides).limit(5).collect()
    if dups:
        shown = ", ".join(f"{r.match_column}={r.match_value!r} ({r.rows} rows)" for r in dups)
        raise DuplicateOverride(f"override table repeats match keys: {shown}")

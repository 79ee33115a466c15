"""Helpers to check reports against their reference SQL.

``duckdb_connection`` registers the raw Parquet tables of a folder as DuckDB
views under their own names; ``compare_with_sql`` runs a report's reference
SQL there and compares schema and rows (as multisets) with a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "double": "DOUBLE",
}


def duckdb_connection(folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        name = path.stem
        if tables is None or name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    return SPARK_TO_DUCK.get(spark_type, spark_type.upper())


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def compare_with_sql(df: DataFrame, con, sql: str, check_schema: bool = True) -> list[str]:
    """Differences between ``df`` and the result of ``sql``; empty when equal."""
    problems: list[str] = []
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t).replace(" ", "") for t in rel.types]
    if list(df.columns) != list(duck_cols):
        problems.append(f"columns differ: spark {df.columns} vs sql {duck_cols}")
        return problems
    if check_schema:
        for f, t in zip(df.schema.fields, duck_types):
            want = _duck_type(f.dataType.simpleString()).replace(" ", "")
            if want != t:
                problems.append(f"type of {f.name}: spark {f.dataType.simpleString()} vs sql {t}")
    left = Counter(spark_rows(df))
    right = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    if left != right:
        only_l = list((left - right).elements())
        only_r = list((right - left).elements())
        problems.append(
            f"rows differ: {sum(left.values())} vs {sum(right.values())}; "
            f"spark only {len(only_l)} e.g. {only_l[:3]}; sql only {len(only_r)} e.g. {only_r[:3]}"
        )
    return problems

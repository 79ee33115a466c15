"""Large tables are written in parts, and temporary ones are removed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ledgerloom.operators.ledger import date_slices
from ledgerloom.session import stored, temporary_tables


def test_every_leg_is_in_one_slice(spark):
    days = "case when id % 10 = 0 then null else date_add(date '2024-01-01', cast(id % 97 as int)) end as transaction_date"
    legs = spark.range(1000).selectExpr("id", days)
    slices = date_slices(legs, legs=100)
    assert len(slices) == 4
    found = [{r.id for r in legs.where(part).collect()} for part in slices]
    assert sum(map(len, found)) == 1000 == len(set().union(*found))
    assert max(map(len, found)) < 400
    assert len(date_slices(legs, legs=1000)) == 1
    undated = legs.withColumn("transaction_date", F.lit(None).cast("date"))
    assert [undated.where(part).count() for part in date_slices(undated, legs=100)] == [1000]


def test_temporary_tables_are_removed(spark):
    def folder(rows):
        return os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))

    with temporary_tables(spark):
        gone, kept = stored(spark.range(3), "gone"), stored(spark.range(3), "kept", spark.range(2), keep=True)
        folders = [folder(gone), folder(kept)]
        assert all(map(os.path.isdir, folders))
    assert [os.path.isdir(f) for f in folders] == [False, True]
    assert kept.count() == 5

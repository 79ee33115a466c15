"""Staging, skew-safe building blocks, invariants and plan shape."""

import datetime as dt
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerloom.config import LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.running import running_totals
from ledgerloom.plans import queries as q
from ledgerloom.plans.build import LedgerBuild
from ledgerloom.session import stored
from ledgerloom.sources.staging import SchemaMismatch, conform, load_sources, stage


def test_conform_fills_missing_columns_and_writes_ids_as_integers(spark):
    schema = StructType([StructField("id", DoubleType()), StructField("source_relation", StringType()),
                         StructField("extra", StringType()), StructField("_deleted", StringType())])
    df = spark.createDataFrame([(12.0, "c1", "x", None)], schema)
    with pytest.raises(SchemaMismatch):
        conform(df, "payments")  # _deleted held as text
    ok = spark.createDataFrame([(12.0, "c1", "x")], "id double, source_relation string, extra string")
    row = conform(ok, "payments").collect()[0]
    assert row.id == "12" and row.total_amount is None and "extra" not in row.asDict()


def test_soft_deletes_keep_null_and_false(spark):
    df = spark.createDataFrame(
        [(1, "c1", True), (2, "c1", False), (3, "c1", None)], "id long, source_relation string, _deleted boolean"
    )
    kept = stage(conform(df, "bills"), "bills")
    assert sorted(r.bill_id for r in kept.collect()) == ["2", "3"]


def _random_ledger(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        series = rnd.choice([("c1", "10", None), ("c1", "10", "0"), ("c1", None, None), ("c2", "5", "1")] +
                            [("c1", "10", None)] * 6)  # one hot series
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(-10000, 10000)) / 100
        rows.append((*series, dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60)), str(rnd.randint(1, 400)),
                     rnd.randint(0, 5), f"u{i}", amount))
    schema = ("source_relation string, account_id string, class_id string, d date, doc string, idx int, "
              "uid string, amt decimal(19,4)")
    return spark.createDataFrame(rows, schema)


def test_running_totals_equal_a_single_window(spark):
    df = _random_ledger(spark)
    got = running_totals(df, series=["source_relation", "account_id", "class_id"], day="d", document=F.col("doc"),
                         within_order=[F.col("idx"), F.col("uid")], values={"run": ("amt", "decimal(19,4)")})
    w = (Window.partitionBy("source_relation", "account_id", "class_id").orderBy("d", "doc", "idx", "uid")
         .rowsBetween(Window.unboundedPreceding, 0))
    want = df.withColumn("run", F.sum("amt").over(w).cast("decimal(19,4)"))
    assert sorted(map(tuple, got.select("uid", "run").collect())) == sorted(map(tuple, want.select("uid", "run").collect()))


def test_salted_join_equals_broadcast_join(spark):
    fact = spark.createDataFrame([(i, "k1" if i % 3 else f"k{i % 7}") for i in range(500)], "id long, k string")
    dim = spark.createDataFrame([("k1", 1), ("k2", 2), ("k5", 5)], "k string, v int")
    broadcast = dimension_join(fact, dim, ["k"], how="left", salt_by=["id"])
    salted = dimension_join(fact, dim, ["k"], how="left", salt_by=["id"],
                            settings=LedgerSettings(broadcast_row_limit=0, salt_buckets=8))
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, salted.collect()))


def test_invariants_on_sample(spark, small_dir):
    b = LedgerBuild(load_sources(spark, small_dir))
    # debits equal credits on every document whose legs all carry an amount
    legs = b.all_postings
    complete = legs.groupBy("source_relation", "transaction_source", "transaction_id").agg(
        F.min(F.col("amount").isNotNull()).alias("ok"))
    from ledgerloom.operators.checks import unbalanced_documents
    bad = unbalanced_documents(legs).join(complete.where("ok"), ["source_relation", "transaction_source",
                                                                 "transaction_id"])
    assert bad.count() == 0
    # ending = beginning + net in every balance-sheet row; other accounts carry no balance
    bp = b.general_ledger_by_period
    sheet = bp.where("financial_statement_helper = 'balance_sheet'")
    assert sheet.where("period_beginning_balance + period_net_change != period_ending_balance").count() == 0
    assert bp.where("financial_statement_helper <> 'balance_sheet' and (period_beginning_balance <> 0 "
                    "or period_beginning_converted_balance <> 0 or period_ending_balance <> 0)").count() == 0
    # the last running balance of a balance-sheet series equals its last period ending balance
    gl = b.general_ledger.where("financial_statement_helper = 'balance_sheet'")
    w = Window.partitionBy("source_relation", "account_id", "class_id").orderBy(
        F.col("transaction_date").desc(), F.col("transaction_id").desc(), F.col("transaction_index").desc(),
        F.col("transaction_source").desc(), F.col("transaction_type").desc(), F.col("unique_id").desc())
    last = gl.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        "source_relation", "account_id", "class_id", F.coalesce("running_balance", F.lit(0)).alias("rb"))
    final_month = bp.agg(F.max("period_first_day")).collect()[0][0]
    ends = bp.where(F.col("period_first_day") == final_month).select(
        "source_relation", "account_id", "class_id", "period_ending_balance")
    cmp = last.join(ends, [last[c].eqNullSafe(ends[c]) for c in ("source_relation", "account_id", "class_id")])
    assert cmp.where("rb != period_ending_balance").count() == 0


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(q.invoice_postings(spark, small_dir))
    assert "private_note" not in plan and "delivery_type" not in plan
    assert "PushedFilters" in plan


def _shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

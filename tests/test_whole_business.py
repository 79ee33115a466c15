"""Reports over every document kind, in the layout in which the tables are landed, and comparisons of builds."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import ALL_KINDS, LedgerSettings
from ledgerloom.functions.money import convert_implied
from ledgerloom.operators import checks, lines, settlement
from ledgerloom.plans.build import LedgerBuild
from ledgerloom.sources.staging import CatalogTables, load_sources, raw_path

LANDED = ("accounts", "catalog_items", "invoices", "invoice_lines", "list_entries", "other_documents", "other_document_lines")


@pytest.fixture()
def landed(spark, small_dir):
    """Views of landed tables; ``landed(accounts=changed)`` gives a build in which that table is another one."""

    def build(settings, **changed):
        for table in LANDED:
            df = changed.get(table, spark.read.parquet(raw_path(small_dir, table)))
            df.createOrReplaceTempView(f"landed_{table}")
        return LedgerBuild(load_sources(spark, CatalogTables("landed_")), settings)

    return build


def test_tax_goes_to_the_account_named_after_the_agency(spark, small_dir, landed):
    lists = spark.read.parquet(raw_path(small_dir, "list_entries"))
    accounts = spark.read.parquet(raw_path(small_dir, "accounts"))
    agency = lists.where("list_type = 'tax_agency'").orderBy("source_relation", F.col("id").desc()).first()  # has no account yet
    rates = {str(r.id) for r in lists.where((F.col("list_type") == "tax_rate") & (F.col("tax_agency_id") == agency.id)
                                            & (F.col("source_relation") == agency.source_relation)).collect()}
    own = accounts.limit(1).select([
        {"id": F.lit(99999).cast("long"), "source_relation": F.lit(agency.source_relation), "name": F.lit(f"{agency.name} Payable"),
         "classification": F.lit("Liability"), "active": F.lit(True), "_deleted": F.lit(False)}.get(c, F.col(c)).alias(c) for c in accounts.columns])
    settings = LedgerSettings(use_tax_agencies=True)

    def taxed(**changed):
        b = landed(settings, **changed)
        credits = b.tax_postings_of("invoice").where("transaction_type = 'credit'").select(
            "source_relation", F.col("transaction_id").alias("invoice_id"), (F.col("index") - 10000).alias("index"), "account_id")
        return [r for r in b.sources["invoice_tax_lines"].join(credits, ["source_relation", "invoice_id", "index"]).collect()]

    rows = taxed(accounts=accounts.unionByName(own))
    of_agency = [r for r in rows if r.source_relation == agency.source_relation and r.tax_rate_id in rates]
    assert of_agency and {r.account_id for r in of_agency} == {"99999"}
    assert "99999" not in {r.account_id for r in rows if r not in of_agency}
    gone = (F.col("list_type") == "tax_agency") & (F.col("id") == agency.id) & (F.col("source_relation") == agency.source_relation)
    deleted = lists.withColumn("_deleted", gone | F.coalesce("_deleted", F.lit(False)))
    assert {r.account_id for r in taxed(list_entries=deleted) if r.source_relation == agency.source_relation and r.tax_rate_id in rates} == {None}


def test_lines_are_known_as_bundles_by_their_item(spark, small_dir, landed):
    lists = spark.read.parquet(raw_path(small_dir, "list_entries"))
    bundles = {(r.source_relation, str(r.bundle_id)) for r in lists.where("list_type = 'bundle_item' and not coalesce(_deleted, false)").collect()}
    settings = LedgerSettings(expand_invoice_bundles=True)
    free = spark.read.parquet(raw_path(small_dir, "invoices")).withColumn("total_amount", F.lit(0.0))
    b = landed(settings, invoices=free)
    sold = {(r.source_relation, r.invoice_id, r["index"]) for r in b.sources["invoice_lines"].collect()
            if (r.source_relation, r.sales_item_item_id or r.item_id) in bundles}
    legs = b.invoice_postings.withColumn("line", F.coalesce("_parent_index", "index")).collect()
    of_bundles = [r for r in legs if (r.source_relation, r.transaction_id, r.line) in sold]
    assert of_bundles and {r.amount for r in of_bundles} == {D(0)}
    assert sum(r.amount or 0 for r in legs) > 0
    none = landed(settings, invoices=free, list_entries=lists.withColumn("_deleted", F.lit(True)))
    assert none.invoice_postings.where("amount = 0").count() < len(of_bundles)


def test_jobs_count_for_their_customers(spark):
    rows = [("c", "A", "sales", D(10)), ("c", "A:x", "sales", D(5)), ("c", "A:x:y", "expense", D(2)), ("c", "AB", "expense", D(1)),
            ("d", "A:x", "sales", None), ("c", None, "expense", D(4))]
    table = spark.createDataFrame(rows, "source_relation string, customer_name string, transaction_source string, converted_amount decimal(26,8)")
    want = defaultdict(lambda: [0, D(0), D(0)])
    for company, name, source, amount in rows:
        parts = name.split(":") if name else [None]
        for i in range(1, len(parts) + 1):
            entry = want[company, ":".join(parts[:i]) if name else None]
            entry[0] += 1
            entry[1 if source == "sales" else 2] += amount or 0
    got = {(r.source_relation, r.customer_name): (r.line_count, r.sales_amount, r.expense_amount, r.margin_amount) for r in lines.customer_margins(table).collect()}
    assert got == {k: (n, s, e, s - e) for k, (n, s, e) in want.items()}


def test_payment_patterns(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [("c", "1", day(1), day(9), day(9), D(0)), ("c", "1", day(1), day(3), day(5), D(0)), ("c", "1", day(5), None, day(4), D(0)),
            ("c", "1", day(1), day(9), day(20), D(1)), ("c", "2", day(1), day(2), None, D(0))]
    table = spark.createDataFrame(
        rows, "source_relation string, party_id string, transaction_date date, due_date date, recent_payment_date date, current_balance decimal(19,4)")
    names = spark.createDataFrame([("c", "1", "One")], "source_relation string, customer_id string, fully_qualified_name string")
    got = {tuple(r) for r in settlement.customer_payment_patterns(table, names).collect()}
    assert got == {("c", "1", "One", 4, 3, 1, 4.0), ("c", "2", None, 1, 0, 0, None)}


def test_changed_rows_equal_a_comparison_of_sets(spark):
    schema = "source_relation string, day date, a string, b string, note string"
    old = [("c", dt.date(2025, 1 + i % 3, 1), str(i), None, "x") for i in range(300)]
    old += [("c", dt.date(2025, 1, 1), "twice", None, "x")] * 2 + [("c", None, "p", None, "x"), ("c", dt.date(2025, 9, 1), "late", None, "x")]
    new = [r for r in old if r[2] != "7"] + [("c", dt.date(2025, 2, 1), "new", None, "x"), (None, None, None, None, None)]
    new.remove(("c", None, "p", None, "x"))
    new.append(("c", None, None, "p", "other"))  # the same value under another column
    new.remove(("c", dt.date(2025, 1, 1), "twice", None, "x"))
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new[:-3] + new[-2:])]
    got = {tuple(r) for r in checks.changed_rows(*frames, exclude=["note"], day="day", ignore_from="2025-06-01").collect()}
    kept = [{r[:4] for r in map(tuple, f.collect()) if r[1] is None or r[1] < dt.date(2025, 6, 1)} for f in frames]
    assert got == {(*r, "old_only") for r in kept[0] - kept[1]} | {(*r, "new_only") for r in kept[1] - kept[0]}
    assert checks.changed_rows(frames[0], frames[0]).count() == 0


def test_builds_are_compared_with_one_shuffle_of_their_rows(spark):
    rows = spark.createDataFrame([("c1", "1", 2)], "source_relation string, transaction_id string, amount int")
    plan = checks.changed_rows(rows, rows, output=["transaction_id"])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "transaction_id" in line]
    assert len(shuffles) == 1, shuffles


def test_large_deposits_convert(spark):
    money = "decimal(19,4)"
    table = spark.createDataFrame([(D("2000000000000"), D("2000000000000"), D("3000000000000")), (D("1"), D("3"), D("2")), (D("5"), D("0"), D("1"))],
                                  f"a {money}, t {money}, h {money}")
    got = [r[0] for r in table.select(convert_implied("a", "t", "h")).collect()]
    assert got == [D("3000000000000"), D("0.66666667"), D("5")]

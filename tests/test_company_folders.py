"""Raw tables landed in one folder per company (all rows made up for the test)."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources.staging import CompanyFolders, SchemaMismatch, read_raw


def _land(spark, root, companies, **columns):
    for company in companies:
        row = spark.range(1, 3).select("id", F.lit(f"item of {company}").alias("name"), *[c.alias(n) for n, c in columns.items()])
        row.coalesce(1).write.parquet(f"{root}/{company}/catalog_items.parquet")


def _plan_lines(df):
    return len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())


def test_one_scan_reads_all_companies(spark, scratch):
    few, many = f"{scratch}/few", f"{scratch}/many"
    _land(spark, few, ["a b+c%"])
    _land(spark, many, [f"company {n}" for n in range(11)])
    # one company lands a column that the others lack
    _land(spark, many, ["company 11"], unit_price=F.lit(2.5))
    one, all_ = (read_raw(spark, CompanyFolders(root), "catalog_items") for root in (few, many))
    assert {r.source_relation for r in one.collect()} == {"a b+c%"}
    rows = all_.collect()
    assert len(rows) == 24 and all(r.name == f"item of {r.source_relation}" for r in rows)
    assert {r.source_relation for r in rows if r.unit_price is not None} == {"company 11"}
    assert _plan_lines(all_) == _plan_lines(one)
    stacked = read_raw(spark, {f"company {n}": f"{many}/company {n}" for n in range(12)}, "catalog_items")
    assert stacked.exceptAll(all_).count() == 0 and stacked.count() == 24


@pytest.mark.parametrize("bad", ["company 0", "company 5", "company 8"])
def test_the_one_file_of_another_type_is_named(spark, scratch, bad):
    _land(spark, scratch, [c for c in (f"company {n}" for n in range(9)) if c != bad], unit_price=F.lit(2.5))
    _land(spark, scratch, [bad], unit_price=F.lit("two and a half"))
    with pytest.raises(SchemaMismatch, match=f"{bad}/catalog_items.parquet/.*unit_price: found string"):
        read_raw(spark, CompanyFolders(scratch), "catalog_items")

"""Override tables, report publishing, the incremental ledger and the invoice stream."""

import pytest
from ledgerloom.plans import queries as q
from ledgerloom.sources.overrides import DuplicateOverride, read_overrides
from ledgerloom.sources.staging import load_sources, raw_path
from ledgerloom.streaming.invoice_stream import start_invoice_postings


def _csv(spark, folder, header, rows):
    spark.createDataFrame([tuple("" if v is None else str(v) for v in r) for r in rows], header).coalesce(1) \
        .write.option("header", True).csv(folder)
    return folder


HEADER = ["report", "account_class", "account_type", "account_sub_type", "account_number", "ordinal"]


def test_override_table_rejects_repeated_keys(spark, scratch):
    path = _csv(spark, f"{scratch}/dup", HEADER, [("x", None, "Bank", None, None, 1), ("y", None, "Bank", None, None, 2)])
    with pytest.raises(DuplicateOverride):
        read_overrides(spark, path)


def test_stream_posts_lines_that_arrive_before_their_header(spark, scratch, small_dir):
    invoices = spark.read.parquet(raw_path(small_dir, "invoices"))
    lines = spark.read.parquet(raw_path(small_dir, "invoice_lines"))
    static = load_sources(spark, small_dir)
    inv_in, line_in = f"{scratch}/in/invoices", f"{scratch}/in/lines"
    invoices.limit(0).write.parquet(f"{inv_in}/d=0")
    lines.write.parquet(f"{line_in}/d=1")

    def run():
        start_invoice_postings(spark, f"{inv_in}/*/*.parquet", f"{line_in}/*/*.parquet", static["catalog_items"],
                               static["accounts"], f"{scratch}/legs", f"{scratch}/ckpt").awaitTermination()

    run()
    assert spark.read.parquet(f"{scratch}/legs").count() == 0
    invoices.write.parquet(f"{inv_in}/d=2")
    run()
    run()  # a restart with nothing new adds nothing
    got = spark.read.parquet(f"{scratch}/legs")
    want = q.invoice_postings(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0

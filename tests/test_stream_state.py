"""Where the invoice stream keeps the headers and lines that wait for each other (all rows made up for the test)."""

import datetime as dt
from pathlib import Path

from ledgerloom.sources.schemas import RAW_SCHEMAS
from ledgerloom.streaming.invoice_stream import start_invoice_postings
from ledgerloom.streaming.state import STATE_ON_DISK
from rows import account, build


def landed(spark, table, *rows):
    synced = {"source_relation": "c1", "_synced": dt.datetime(2026, 1, 1)}
    return spark.createDataFrame([tuple((synced | r).get(n) for n in RAW_SCHEMAS[table].names) for r in rows], RAW_SCHEMAS[table])


def test_waiting_invoices_lie_on_disk(spark, scratch):
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    static = build(spark, {"accounts": [account(1, "Accounts Receivable"), account(2, "Income")]}).sources
    line = {"invoice_id": 5, "index": 0, "amount": 10.0, "account_id": 2, "detail_type": "SalesItemLineDetail"}
    header = {"id": 5, "currency_id": "USD", "total_amount": 10.0}
    landed(spark, "invoices").write.parquet(f"{scratch}/invoices/n=0")

    def legs():
        start_invoice_postings(
            spark, f"{scratch}/invoices/*/*.parquet", f"{scratch}/lines/*/*.parquet", static["catalog_items"], static["accounts"],
            f"{scratch}/legs", f"{scratch}/checkpoint",
        ).awaitTermination()
        return sorted((r.transaction_type, r.account_id) for r in spark.read.parquet(f"{scratch}/legs").collect())

    landed(spark, "invoice_lines", line).write.parquet(f"{scratch}/lines/n=1")
    assert legs() == []
    landed(spark, "invoices", header).write.parquet(f"{scratch}/invoices/n=1")
    assert legs() == [("credit", "2"), ("debit", "1")]
    kept = {f.suffix for f in Path(scratch.removeprefix("file:"), "checkpoint/state").rglob("*") if f.is_file() and not f.name.startswith(".")}
    assert ".sst" in kept and ".delta" not in kept
    assert {k: spark.conf.get(k, None) for k in STATE_ON_DISK} == before

"""Post invoice legs continuously as invoice headers and lines arrive.

Headers and lines are two file streams read by their declared schemas.  A
stream-stream inner join on (company, invoice id) keeps each side in state
until its partner arrives, so a line that lands before its header waits for
it, and a header that lands late still posts the lines that came first.  The
joined rows then go through the same posting rules as the batch ledger
(items and control accounts are static, broadcast-joined tables), and legs
are appended to a Parquet sink whose commit log, together with the stream
checkpoint, makes every leg land exactly once across restarts.

By default the join keeps state for every header and line, which is exact
but grows with the data; it lies on disk, so memory does not limit it.  ``max_delay`` (for example ``"30 days"``) bounds
it: both streams get a watermark on ``_synced`` and a line only matches a
header synced within that delay of it, so state older than the watermark is
dropped.  Choose it larger than the longest gap between a header and its
lines in the connector's delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.operators.accounts import control_accounts, item_parent_accounts
from ledgerloom.operators.postings import INVOICE_HEADER_FIELDS, post_invoice_lines
from ledgerloom.sources.schemas import RAW_SCHEMAS
from ledgerloom.sources.staging import conform, stage
from ledgerloom.streaming.state import start_with_state_on_disk


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream, read by its declared schema and staged."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage(conform(reader.parquet(path), table), table)


def invoice_postings_stream(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    items: DataFrame,
    accounts: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
    max_delay: str | None = None,
) -> DataFrame:
    """Streaming legs of invoices from staged header and line streams and static dimensions."""
    lines = invoice_lines.withColumnRenamed("invoice_id", "_l_doc").withColumnRenamed(
        "source_relation", "_l_company"
    )
    hdr = invoices.select(
        F.col("source_relation"),
        F.col("invoice_id").alias("_doc_id"),
        F.col("_synced").alias("_h_synced"),
        *[F.col(c).alias(f"h_{c}") for c in INVOICE_HEADER_FIELDS],
    )
    cond = (lines["_l_company"] == hdr["source_relation"]) & (lines["_l_doc"] == hdr["_doc_id"])
    if max_delay:
        lines = lines.withWatermark("_synced", max_delay)
        hdr = hdr.withWatermark("_h_synced", max_delay)
        delay = F.expr(f"INTERVAL {max_delay}")
        cond = (
            cond
            & (lines["_synced"] >= hdr["_h_synced"] - delay)
            & (lines["_synced"] <= hdr["_h_synced"] + delay)
        )
    joined = lines.join(hdr, cond, "inner").drop("_l_company", "_l_doc")
    return post_invoice_lines(joined, item_parent_accounts(items), control_accounts(accounts, settings), settings)


def start_invoice_postings(
    spark: SparkSession,
    invoices_path: str,
    lines_path: str,
    items: DataFrame,
    accounts: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    settings: LedgerSettings = DEFAULT_SETTINGS,
    max_delay: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the invoice-posting stream into a Parquet sink.

    ``items`` and ``accounts`` are the staged (live) catalog and chart.
    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it runs on ``processing_time`` triggers.  Restarting
    with the same ``checkpoint_path`` resumes where the last run stopped.
    """
    legs = invoice_postings_stream(
        read_stream(spark, invoices_path, "invoices"),
        read_stream(spark, lines_path, "invoice_lines"),
        items,
        accounts,
        settings,
        max_delay,
    )
    writer = legs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_state_on_disk(spark, writer, sink_path)

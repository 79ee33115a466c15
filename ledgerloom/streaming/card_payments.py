"""Keep totals of what was paid on each credit card current as payments arrive.

Payments land in several versions, in any order and some more than once; only the
latest version of a payment counts, and a deleted one takes the payment out.  The
stream keeps the latest version of every payment in a disk-backed state store.  When
a newer one arrives, it appends changes to a Parquet table: one that takes the old
version out of the totals and one that adds the new.  Totals are sums over those
changes, so a payment may move to another card or an earlier date, and no card, however
busy, is gathered in one task.

The checkpoint and the table's commit log make every change land exactly once across
restarts.  The state holds one small row per payment, as a version may be replaced at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ledgerloom.functions.money import convert, sum_converted, sum_money
from ledgerloom.streaming.invoice_stream import read_stream
from ledgerloom.streaming.state import STATE_STORE, start_with_state_on_disk

__all__ = ["STATE_STORE", "LatestPayment", "card_payment_changes", "card_payment_totals", "start_card_payment_changes"]

PAYMENT = ["source_relation", "credit_card_payment_id"]
CARD = ["source_relation", "credit_card_account_id", "currency_id"]
COUNTED = "credit_card_account_id string, currency_id string, transaction_date date, amount decimal(19,4), converted_amount decimal(26,8)"
VERSION = f"updated bigint, synced bigint, deleted boolean, {COUNTED}"
VERSION_FIELDS = [field.split()[0] for field in VERSION.split(", ")]
CHANGES = f"source_relation string, payment_count int, {COUNTED}"


class LatestPayment(StatefulProcessor):
    """Remembers a payment's latest version and tells what a newer one changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", VERSION)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.latest.get() if self.latest.exists() else None
        after = before
        for row in rows:
            version = tuple(row[name] for name in VERSION_FIELDS)
            if after is None or version[:2] > after[:2]:
                after = version
        if after is before:
            return
        self.latest.update(after)
        for version, sign in ((before, -1), (after, 1)):
            if version is not None and not version[2]:
                card, currency, date, amount, converted = version[3:]
                yield Row(
                    source_relation=key[0], payment_count=sign, credit_card_account_id=card, currency_id=currency, transaction_date=date,
                    amount=None if amount is None else sign * amount,
                    converted_amount=None if converted is None else sign * converted,
                )

    def close(self) -> None:
        pass


def _instant(time: str) -> Column:
    """Microseconds since 1970; a missing time comes before all others."""
    return F.coalesce(F.unix_micros(time), F.lit(-(2**63)))


def card_payment_changes(payments: DataFrame) -> DataFrame:
    """Stream of signed changes to the totals, from a staged stream of payment versions."""
    versions = payments.select(
        *PAYMENT, _instant("updated_at").alias("updated"), _instant("_synced").alias("synced"), F.coalesce("_deleted", F.lit(False)).alias("deleted"), *CARD[1:],
        "transaction_date", "amount", convert("amount", "exchange_rate").alias("converted_amount"),
    )
    return versions.groupBy(*PAYMENT).transformWithState(LatestPayment(), CHANGES, "append", "none")


def start_card_payment_changes(
    spark: SparkSession,
    payments_path: str,
    changes_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that appends changes to the table at ``changes_path``.

    With ``available_now`` it works through everything that has arrived and stops;
    otherwise it runs on ``processing_time`` triggers.  Restarting with the same
    ``checkpoint_path`` resumes where the last run stopped.
    """
    changes = card_payment_changes(read_stream(spark, payments_path, "credit_card_payments", max_files_per_trigger))
    writer = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_state_on_disk(spark, writer, changes_path)


def card_payment_totals(changes: DataFrame) -> DataFrame:
    """What was paid per company, card and currency, with the date of the last payment that counts.

    Changes are summed by date first: a date counts only while payments are left on it.
    """
    sums = [F.sum("payment_count").alias("payment_count"), sum_money("amount").alias("amount"), sum_converted("converted_amount").alias("converted_amount")]
    days = changes.groupBy(*CARD, "transaction_date").agg(*sums).where("payment_count > 0")
    return days.groupBy(*CARD).agg(
        F.sum("payment_count").alias("payment_count"),
        sum_money("amount").alias("paid_amount"),
        sum_converted("converted_amount").alias("paid_converted_amount"),
        F.max("transaction_date").alias("last_payment_date"),
    )

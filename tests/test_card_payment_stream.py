"""The stream of card payments: late, repeated, corrected and deleted versions (all payments made up for the test)."""

import datetime as dt
from decimal import Decimal

from ledgerloom.sources.schemas import RAW_SCHEMAS
from ledgerloom.streaming.card_payments import STATE_STORE, card_payment_totals, start_card_payment_changes


def version(id, updated, amount, card=7, day=1, rate=None, deleted=False):
    row = {
        "id": id, "source_relation": "c1", "transaction_date": dt.date(2026, 3, day), "currency_id": "USD",
        "exchange_rate": rate, "amount": amount, "credit_card_account_id": card, "_deleted": deleted,
        "updated_at": dt.datetime(2026, 4, updated), "_synced": dt.datetime(2026, 5, 1),
    }
    return tuple(row.get(name) for name in RAW_SCHEMAS["credit_card_payments"].names)


def test_totals_follow_the_latest_versions_across_restarts(spark, scratch):
    store = spark.conf.get(STATE_STORE, None)

    def arrive(n, *versions):
        if versions:
            rows = spark.createDataFrame(list(versions), RAW_SCHEMAS["credit_card_payments"])
            rows.coalesce(1).write.parquet(f"{scratch}/in/n={n}")
        start_card_payment_changes(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/changes", f"{scratch}/state").awaitTermination()
        totals = card_payment_totals(spark.read.parquet(f"{scratch}/changes")).collect()
        return {t.credit_card_account_id: (t.payment_count, t.paid_amount, t.paid_converted_amount, t.last_payment_date.day) for t in totals}

    first = arrive(1, version(1, 5, 10.0, day=9), version(2, 5, 20.0, rate=0.5), version(2, 5, 20.0, rate=0.5), version(3, 5, 1.0, card=None))
    assert first == {"7": (2, Decimal(30), Decimal(20), 9), None: (1, Decimal(1), Decimal(1), 1)}
    # an older version arrives late, and one that is known already
    assert arrive(2, version(1, 4, 99.0, day=20), version(1, 5, 10.0, day=9)) == first
    # a correction moves a payment to an earlier date, another one to a card of its own
    moved = arrive(3, version(1, 6, 11.0, day=2), version(3, 6, 1.0, card=8))
    assert moved == {"7": (2, Decimal(31), Decimal(21), 2), "8": (1, Decimal(1), Decimal(1), 1)}
    # deleted payments count nowhere, also if their older versions arrive afterwards
    assert arrive(4, version(3, 8, 1.0, card=8, deleted=True), version(4, 8, 5.0, deleted=True)) == {"7": moved["7"]}
    last = arrive(5, version(3, 7, 1.0, card=8), version(4, 7, 5.0))
    assert last == {"7": moved["7"]}
    assert arrive(6) == last
    assert spark.conf.get(STATE_STORE, None) == store

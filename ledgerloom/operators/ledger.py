"""General ledger: posting legs with account details, signs and running balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.money import CONVERTED, MONEY
from ledgerloom.functions.running import running_totals

ACCOUNT_DETAIL = [
    "account_number",
    "account_name",
    "is_sub_account",
    "parent_account_number",
    "parent_account_name",
    "account_type",
    "account_sub_type",
    "account_class",
    "financial_statement_helper",
]

LEDGER_COLUMNS = [
    "unique_id",
    "source_relation",
    "transaction_id",
    "transaction_index",
    "transaction_date",
    "customer_id",
    "vendor_id",
    "amount",
    "account_id",
    "class_id",
    "department_id",
    "transaction_type",
    "transaction_source",
    *ACCOUNT_DETAIL,
    "adjusted_amount",
    "adjusted_converted_amount",
    "running_balance",
    "running_converted_balance",
    "period_first_day",
    "period_last_day",
    "created_at",
    "updated_at",
]

SERIES = ["source_relation", "account_id", "class_id"]


ENTRY_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("running_balance", "running_converted_balance")]
ENTRY_COLUMNS.insert(ENTRY_COLUMNS.index("amount") + 1, "converted_amount")

# What tells the legs of the ledger apart; ``unique_id`` is their hash.
KEY = ["transaction_id", "source_relation", "transaction_index", "account_id", "transaction_type", "transaction_source"]


def keyed_postings(postings: DataFrame) -> DataFrame:
    """Postings whose ``_parent_index``, if they have one, is set only where the key of a leg needs it.

    Expanded bundle components take their component's index, which can equal
    another line's; such colliding legs add their line's index to the key.  The
    window holds the legs of one key, so it stays small.
    """
    if "_parent_index" not in postings.columns:
        return postings
    w = Window.partitionBy(*["index" if c == "transaction_index" else c for c in KEY])
    return postings.withColumn("_parent_index", F.when(F.count(F.lit(1)).over(w) > 1, F.col("_parent_index")))


def described_legs(postings: DataFrame, classifications: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``keyed_postings`` with account details, signed amounts, month bounds and ``unique_id``.

    All of these follow from a leg and its account, so they can be added
    wherever the legs are read and need not be stored or shuffled.  A leg is
    signed ``+amount`` when its side equals the account's normal side and
    ``-amount`` otherwise, unknown accounts included.
    """
    acct = classifications.select(
        "source_relation", "account_id", *ACCOUNT_DETAIL, F.col("transaction_type").alias("_normal_side")
    )
    j = dimension_join(
        postings.withColumnRenamed("index", "transaction_index"),
        acct,
        ["source_relation", "account_id"],
        how="left",
        salt_by=["source_relation", "transaction_source", "transaction_id", "transaction_index", "transaction_type"],
        settings=settings,
    )
    same = F.col("transaction_type") == F.col("_normal_side")
    unique_id = surrogate_key(*KEY)
    if "_parent_index" in j.columns:
        unique_id = F.when(F.col("_parent_index").isNotNull(), surrogate_key(*KEY, "_parent_index")).otherwise(unique_id)
    return j.select(
        "*",
        unique_id.alias("unique_id"),
        F.when(same, F.col("amount")).otherwise(-F.col("amount")).cast(MONEY).alias("adjusted_amount"),
        F.when(same, F.col("converted_amount")).otherwise(-F.col("converted_amount")).cast(CONVERTED)
        .alias("adjusted_converted_amount"),
        F.trunc("transaction_date", "month").alias("period_first_day"),
        F.last_day("transaction_date").alias("period_last_day"),
    )


def ledger_entries(
    postings: DataFrame, classifications: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The general ledger without running balances.

    Period reports start from it so they never pay for the running-balance windows.
    """
    return described_legs(keyed_postings(postings), classifications, settings).select(*ENTRY_COLUMNS)


# Legs that a part of the ledger should have at least, and the most parts, since each reads all stored legs.
SLICE_LEGS = 1_000_000
SLICES = 4


def date_slices(postings: DataFrame, legs: int = SLICE_LEGS, most: int = SLICES) -> list[Column]:
    """Conditions on ``transaction_date`` that split the ledger of ``postings`` into parts of similar size.

    Every leg, undated ones included, meets exactly one of them.  Running
    balances know what came before a day, so parts can be computed and
    written one after another, and only one part's shuffle is on disk.
    """
    day = F.col("transaction_date")
    shares = [i / most for i in range(1, most)]
    count, days = postings.agg(F.count(F.lit(1)), F.percentile_approx(day, shares)).first()
    parts = min(most, -(-count // legs))
    if parts < 2 or not days:
        return [F.lit(True)]
    cuts = sorted({days[i * most // parts - 1] for i in range(1, parts)})
    first = F.coalesce(day <= F.lit(cuts[0]), F.lit(True))
    return [first, *[(day > F.lit(a)) & (day <= F.lit(b)) for a, b in zip(cuts, cuts[1:])], day > F.lit(cuts[-1])]


def general_ledger(
    postings: DataFrame, classifications: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ledger of ``keyed_postings`` with cumulative signed amounts per (company, account, class) series.

    Order: transaction_date, transaction_id as text, transaction_index,
    transaction_source, transaction_type, unique_id; NULL class is a series
    of its own.
    """
    out = running_totals(
        postings,
        series=SERIES,
        day="transaction_date",
        document=F.col("transaction_id").cast("string"),
        within_order=[F.col("transaction_index"), F.col("transaction_source"), F.col("transaction_type"),
                      F.col("unique_id")],
        values={
            "running_balance": ("adjusted_amount", MONEY),
            "running_converted_balance": ("adjusted_converted_amount", CONVERTED),
        },
        derive=lambda legs: described_legs(legs, classifications, settings),
    )
    return out.select(*LEDGER_COLUMNS)

"""Double-entry legs.

Every posting rule ends the same way: one source row (a document line or a
header) becomes a debit leg and a credit leg.  ``emit_legs`` produces both in
a single pass with ``inline(array(struct, struct))`` instead of scanning and
joining the source twice and unioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import CONVERTED, MONEY

# Column order shared by every posting set.
POSTING_COLUMNS = [
    "transaction_id",
    "source_relation",
    "index",
    "transaction_date",
    "customer_id",
    "vendor_id",
    "amount",
    "converted_amount",
    "account_id",
    "class_id",
    "department_id",
    "transaction_type",
    "transaction_source",
    "created_at",
    "updated_at",
]

POSTING_TYPES = {
    "transaction_id": "string",
    "source_relation": "string",
    "index": "bigint",
    "transaction_date": "date",
    "customer_id": "string",
    "vendor_id": "string",
    "amount": MONEY,
    "converted_amount": CONVERTED,
    "account_id": "string",
    "class_id": "string",
    "department_id": "string",
    "transaction_type": "string",
    "transaction_source": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}


def emit_legs(
    df: DataFrame,
    *,
    transaction_id: Column,
    index: Column,
    transaction_date: Column,
    amount: Column,
    converted_amount: Column,
    debit_account: Column,
    credit_account: Column,
    transaction_source: Column,
    customer_id: Column | None = None,
    vendor_id: Column | None = None,
    class_id: Column | None = None,
    department_id: Column | None = None,
    created_at: Column | None = None,
    updated_at: Column | None = None,
    parent_index: Column | None = None,
) -> DataFrame:
    """Two legs per input row, in the shared posting schema.

    ``parent_index`` (expanded bundle components only) is carried as an extra
    ``_parent_index`` column for the ledger's key rule.
    """
    null = F.lit(None)
    common = {
        "transaction_id": transaction_id,
        "source_relation": F.col("source_relation"),
        "index": index,
        "transaction_date": transaction_date,
        "customer_id": customer_id if customer_id is not None else null,
        "vendor_id": vendor_id if vendor_id is not None else null,
        "amount": amount,
        "converted_amount": converted_amount,
        "class_id": class_id if class_id is not None else null,
        "department_id": department_id if department_id is not None else null,
        "transaction_source": transaction_source,
        "created_at": created_at if created_at is not None else null,
        "updated_at": updated_at if updated_at is not None else null,
    }
    sides = F.array(
        F.struct(debit_account.cast("string").alias("account_id"), F.lit("debit").alias("transaction_type")),
        F.struct(credit_account.cast("string").alias("account_id"), F.lit("credit").alias("transaction_type")),
    )
    extra = [parent_index.cast("bigint").alias("_parent_index")] if parent_index is not None else []
    staged = df.select(*[c.alias(f"_leg_{n}") for n, c in common.items()], *extra, F.inline(sides))
    return staged.select(
        *[
            (F.col(f"_leg_{n}") if n in common else F.col(n)).cast(POSTING_TYPES[n]).alias(n)
            for n in POSTING_COLUMNS
        ],
        *(["_parent_index"] if parent_index is not None else []),
    )


def conform_postings(df: DataFrame, keep_parent_index: bool = False) -> DataFrame:
    """Project any leg set onto the shared posting schema."""
    cols = [F.col(n).cast(POSTING_TYPES[n]).alias(n) for n in POSTING_COLUMNS]
    if keep_parent_index:
        parent = F.col("_parent_index") if "_parent_index" in df.columns else F.lit(None)
        cols.append(parent.cast("bigint").alias("_parent_index"))
    return df.select(*cols)

"""Ordinals and cash-flow types taken from a user override table.

Matching runs through four left joins, one per match column, each against
the override rows that fill that column; the most specific match wins
separately for each output.  Overrides replace the built-in rules entirely
(no match gives NULL), ignore the ``report`` column and apply to all
companies.  The override table is a hand-kept CSV; its size is checked
before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dim_fits_broadcast
from ledgerloom.sources.overrides import MATCH_COLUMNS


def match_overrides(
    rows: DataFrame, overrides: DataFrame, outputs: dict[str, str], settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``outputs`` ({output column: override column}) to ``rows`` by most specific match."""
    small = dim_fits_broadcast(overrides, settings)
    out = rows
    for i, m in enumerate(MATCH_COLUMNS):
        look = overrides.where(F.col(m).isNotNull()).select(
            F.col(m).alias(f"_ov{i}_key"), *[F.col(src).alias(f"_ov{i}_{dst}") for dst, src in outputs.items()]
        )
        look = F.broadcast(look) if small else look
        out = out.join(look, out[m] == look[f"_ov{i}_key"], "left").drop(f"_ov{i}_key")
    for dst in outputs:
        out = out.withColumn(dst, F.coalesce(*[F.col(f"_ov{i}_{dst}") for i in range(len(MATCH_COLUMNS))]))
    return out.drop(*[f"_ov{i}_{dst}" for i in range(len(MATCH_COLUMNS)) for dst in outputs])


def statement_ordinals(
    by_period: DataFrame, overrides: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ledger-by-period rows with ``account_ordinal`` taken from the override table."""
    return match_overrides(by_period.drop("account_ordinal"), overrides, {"account_ordinal": "ordinal"}, settings)


def cash_flow_types(
    balance_sheet_rows: DataFrame, overrides: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Balance-sheet rows with ``cash_flow_type`` and ``cash_flow_ordinal`` from the override table."""
    return match_overrides(
        balance_sheet_rows,
        overrides,
        {"cash_flow_type": "cash_flow_type", "cash_flow_ordinal": "ordinal"},
        settings,
    )

"""Financial statements built from the monthly balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.money import CONVERTED, MONEY

STATEMENT_ACCOUNT = [
    "account_id",
    "account_number",
    "account_name",
    "is_sub_account",
    "parent_account_number",
    "parent_account_name",
    "account_type",
    "account_sub_type",
    "account_class",
    "class_id",
]

STATEMENT_COLUMNS = [
    "source_relation",
    "calendar_date",
    "period_first_day",
    "period_last_day",
    *STATEMENT_ACCOUNT,
    "amount",
    "converted_amount",
    "account_ordinal",
]

CASH_FLOW_COLUMNS = [
    "source_relation",
    "cash_flow_period",
    *STATEMENT_ACCOUNT,
    "account_unique_id",
    "cash_flow_type",
    "cash_flow_ordinal",
    "cash_beginning_period",
    "cash_ending_period",
    "cash_net_period",
    "cash_converted_beginning_period",
    "cash_converted_ending_period",
    "cash_converted_net_period",
]

# Built-in cash-flow classification, first match wins:
# (account_type values, account_name values, account_class values, type, ordinal)
CASH_FLOW_RULES = [
    (["Bank"], [], [], "Cash or Cash Equivalents", 1),
    (
        ["Accounts Receivable", "Credit Card", "Other Current Asset", "Accounts Payable", "Other Current Liability"],
        ["Net Income Adjustment"],
        [],
        "Operating",
        2,
    ),
    (["Fixed Asset", "Other Asset"], [], [], "Investing", 3),
    (["Long Term Liability"], [], ["Equity"], "Financing", 4),
]


def _statement(by_period: DataFrame, helper: str, amount: str, converted: str) -> DataFrame:
    rows = by_period.where(F.col("financial_statement_helper") == F.lit(helper))
    return rows.select(
        "source_relation",
        F.col("period_first_day").alias("calendar_date"),
        "period_first_day",
        "period_last_day",
        *STATEMENT_ACCOUNT,
        F.col(amount).cast(MONEY).alias("amount"),
        F.col(converted).cast(CONVERTED).alias("converted_amount"),
        "account_ordinal",
    )


def profit_and_loss(by_period: DataFrame) -> DataFrame:
    """Net change of every income-statement series per month."""
    return _statement(by_period, "income_statement", "period_net_change", "period_net_converted_change")


def balance_sheet(by_period: DataFrame) -> DataFrame:
    """Ending balance of every balance-sheet series per month, retained earnings included."""
    return _statement(by_period, "balance_sheet", "period_ending_balance", "period_ending_converted_balance")


def default_cash_flow_type() -> tuple[Column, Column]:
    t = o = None
    for types, names, classes, label, ordinal in CASH_FLOW_RULES:
        cond = F.lit(False)
        if types:
            cond = cond | F.col("account_type").isin(types)
        if names:
            cond = cond | F.col("account_name").isin(names)
        if classes:
            cond = cond | F.col("account_class").isin(classes)
        cond = F.coalesce(cond, F.lit(False))
        t = F.when(cond, F.lit(label)) if t is None else t.when(cond, F.lit(label))
        o = F.when(cond, F.lit(ordinal)) if o is None else o.when(cond, F.lit(ordinal))
    return t.otherwise(F.lit(None).cast("string")), o.otherwise(F.lit(None)).cast("int")


def cash_flow_statement(balance_sheet_rows: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per balance-sheet series and month: type, ordinal and change in ending balance.

    ``classified`` may carry precomputed ``cash_flow_type`` and
    ``cash_flow_ordinal`` columns (from an override table); otherwise the
    built-in rules apply.  Beginning is the series' previous month's ending
    (0 in its first month); net is ending minus beginning with no sign flip.
    The lag window is partitioned by series, so a partition holds one row per
    month.
    """
    src = classified if classified is not None else balance_sheet_rows
    if "cash_flow_type" not in src.columns:
        t, o = default_cash_flow_type()
        src = src.withColumn("cash_flow_type", t).withColumn("cash_flow_ordinal", o)
    w = Window.partitionBy("source_relation", "account_id", "class_id").orderBy("calendar_date")
    begin = F.coalesce(F.lag("amount").over(w), F.lit(0).cast(MONEY)).cast(MONEY)
    begin_c = F.coalesce(F.lag("converted_amount").over(w), F.lit(0).cast(CONVERTED)).cast(CONVERTED)
    out = src.select(
        "*",
        F.col("calendar_date").alias("cash_flow_period"),
        begin.alias("cash_beginning_period"),
        F.col("amount").alias("cash_ending_period"),
        begin_c.alias("cash_converted_beginning_period"),
        F.col("converted_amount").alias("cash_converted_ending_period"),
    )
    extra = {
        "account_unique_id": surrogate_key("account_id", "source_relation", "cash_flow_period", "class_id"),
        "cash_net_period": (F.col("cash_ending_period") - F.col("cash_beginning_period")).cast(MONEY),
        "cash_converted_net_period": (
            F.col("cash_converted_ending_period") - F.col("cash_converted_beginning_period")
        ).cast(CONVERTED),
    }
    return out.select(*[(extra[c] if c in extra else F.col(c)).alias(c) for c in CASH_FLOW_COLUMNS])


# Classes summed by the balance-sheet totals and the label of each.
BALANCE_SHEET_TYPES = {"Asset": "asset", "Liability": "liability", "Equity": "equity"}
INCOME_STATEMENT_TYPES = {"Revenue": "revenue", "Expense": "expense"}


def _label(mapping: dict[str, str]) -> Column:
    chain = None
    for k, v in mapping.items():
        cond = F.col("account_class") == F.lit(k)
        chain = F.when(cond, F.lit(v)) if chain is None else chain.when(cond, F.lit(v))
    return chain


def balance_sheet_totals(by_period: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Asset, liability and equity totals as of a date, over all companies.

    Each (company, account) contributes every row of its latest month that
    starts on or before ``as_of`` (today when not given).
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    rows = by_period.where(
        F.col("account_class").isin(list(BALANCE_SHEET_TYPES)) & (F.col("period_first_day") <= as_of_col)
    )
    w = Window.partitionBy("source_relation", "account_id")
    latest = rows.withColumn("_latest", F.max("period_first_day").over(w)).where(
        F.col("period_first_day") == F.col("_latest")
    )
    return latest.groupBy(_label(BALANCE_SHEET_TYPES).alias("balance_sheet_type")).agg(
        F.sum("period_ending_balance").cast(MONEY).alias("balance"),
        F.sum("period_ending_converted_balance").cast(CONVERTED).alias("converted_balance"),
    )


def income_statement_totals(
    by_period: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Revenue and expense totals per company for months starting in [start, end]."""
    cond = F.col("account_class").isin(list(INCOME_STATEMENT_TYPES))
    if start is not None:
        cond = cond & (F.col("period_first_day") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("period_first_day") <= F.lit(end).cast("date"))
    return (
        by_period.where(cond)
        .groupBy("source_relation", _label(INCOME_STATEMENT_TYPES).alias("income_statement_type"))
        .agg(
            F.sum("period_net_change").cast(MONEY).alias("ending_balance"),
            F.sum("period_net_converted_change").cast(CONVERTED).alias("ending_converted_balance"),
        )
    )


def trial_balance(postings: DataFrame, classifications: DataFrame) -> DataFrame:
    """Debit and credit totals of every account that has legs.

    Legs without an account form a row of their own per company.  Sums come
    first, so account details join one row per account.
    """

    def total(amount: str, side: str, dtype) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == side, F.col(amount))), F.lit(0)).cast(dtype)

    totals = postings.groupBy("source_relation", "account_id").agg(
        total("amount", "debit", MONEY).alias("debit_total"),
        total("amount", "credit", MONEY).alias("credit_total"),
        total("converted_amount", "debit", CONVERTED).alias("converted_debit_total"),
        total("converted_amount", "credit", CONVERTED).alias("converted_credit_total"),
    )
    details = ["account_number", "account_name", "account_type", "account_class"]
    key = ["source_relation", "account_id"]
    return totals.join(classifications.select(*key, *details), key, "left").select(
        *key, *details, "debit_total", "credit_total", "converted_debit_total", "converted_credit_total"
    )


def stacked_statements(pnl: DataFrame, sheet: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """One row per row of the three statements, under common column names."""
    common = ["source_relation", "account_id", "class_id"]
    details = ["account_name", "account_class"]

    def part(name: str, rows: DataFrame, month: str, kind, amount: str, converted: str) -> DataFrame:
        return rows.select(
            F.lit(name).alias("statement"), *common, F.col(month).alias("period_first_day"), *details,
            kind.cast("string").alias("cash_flow_type"), F.col(amount).cast(MONEY).alias("amount"),
            F.col(converted).cast(CONVERTED).alias("converted_amount"),
        )

    none = F.lit(None)
    return (
        part("profit_and_loss", pnl, "calendar_date", none, "amount", "converted_amount")
        .unionByName(part("balance_sheet", sheet, "calendar_date", none, "amount", "converted_amount"))
        .unionByName(part("cash_flow_statement", cash_flow, "cash_flow_period", F.col("cash_flow_type"), "cash_net_period",
                          "cash_converted_net_period"))
    )

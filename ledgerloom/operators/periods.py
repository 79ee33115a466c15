"""Monthly balances per account series, gap-filled over the ledger's span.

The ledger is reduced once, by a grouped sum to (series, month) with
map-side partial aggregation, so hot accounts cost nothing extra.  Every
later step works on that small table: the month spine is the distinct series
with the months of the span exploded onto each (the span bounds are a scalar
subquery, not a driver round trip), and running balances are window sums over
the months with postings.  They are kept as intervals of months and become one
row per month only when they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.functions.money import CONVERTED, MONEY
from ledgerloom.operators.accounts import first_ordinal
from ledgerloom.operators.ledger import SERIES
from ledgerloom.session import checkpoint_root, writing

PERIOD_COLUMNS = [
    "source_relation",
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
    "financial_statement_helper",
    "date_year",
    "period_first_day",
    "period_last_day",
    "period_net_change",
    "period_beginning_balance",
    "period_ending_balance",
    "period_net_converted_change",
    "period_beginning_converted_balance",
    "period_ending_converted_balance",
    "account_ordinal",
]

# Constants of the synthetic retained-earnings row of each company and month.
RETAINED_EARNINGS = {
    "account_id": "9999",
    "account_number": "9999-00",
    "account_name": "Net Income Adjustment",
    "account_type": "Equity",
    "account_sub_type": "RetainedEarnings",
    "account_class": "Equity",
    "financial_statement_helper": "balance_sheet",
}


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Signed sums per (series, month) of ledger entries."""
    return entries.groupBy(*SERIES, F.col("period_first_day")).agg(
        F.sum("adjusted_amount").cast(MONEY).alias("_net"),
        F.sum("adjusted_converted_amount").cast(CONVERTED).alias("_net_conv"),
    )


def stored_monthly_totals(entries: DataFrame) -> DataFrame:
    """``monthly_totals``, checkpointed to the shared folder (runs one job).

    The span bounds, the series list and the values all read this small table,
    so the ledger itself is read a single time.
    """
    checkpoint_root(entries.sparkSession)
    with writing(entries.sparkSession):
        return monthly_totals(entries).checkpoint(eager=True)


def month_spine(monthly: DataFrame) -> DataFrame:
    """Every month of the span (all companies together) for every series.

    ``monthly`` is ``monthly_totals`` of the ledger (or the ledger itself,
    which has ``period_first_day`` too).
    """
    first = monthly.select(F.min("period_first_day")).scalar()
    last = monthly.select(F.max("period_first_day")).scalar()
    series = monthly.select(*SERIES).distinct()
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    spine = series.select(*SERIES, F.posexplode(months).alias("_pos", "period_first_day"))
    return spine.select(
        *SERIES,
        F.trunc("period_first_day", "year").alias("date_year"),
        "period_first_day",
        F.last_day("period_first_day").alias("period_last_day"),
        (F.col("_pos") + 1).cast("int").alias("period_index"),
    )


def balance_intervals(monthly: DataFrame, classifications: DataFrame) -> DataFrame:
    """Balances of every account series as intervals of months, from ``stored_monthly_totals`` of the ledger.

    A series has one row per month with postings.  Its balance holds from ``first_month`` to
    ``last_month``, the month before the next postings or the last of the ledger's span; the net change
    belongs to ``first_month`` alone.  A series that starts after the span does gets a row of zeros for
    the months before.  The rows thus grow with the postings and not with the length of the span, which a
    single mistyped date can stretch by decades.  NULL class and class '0' stay apart, and postings
    without an account form a series of zeros.
    """
    span_first = monthly.select(F.min("period_first_day")).scalar()
    span_last = monthly.select(F.max("period_first_day")).scalar()
    known = F.col("account_id").isNotNull() & F.col("source_relation").isNotNull() & F.col("period_first_day").isNotNull()
    series = Window.partitionBy(*SERIES).orderBy("period_first_day")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    month = F.coalesce("period_first_day", span_first)
    active = monthly.select(
        *SERIES,
        "period_first_day",
        F.when(known, F.col("_net")).alias("_known"),
        F.when(known, F.col("_net_conv")).alias("_known_conv"),
    ).select(
        *SERIES,
        month.alias("first_month"),
        F.coalesce(F.add_months(F.lead("period_first_day").over(series), -1), span_last).alias("last_month"),
        F.coalesce("_known", F.lit(0)).cast(MONEY).alias("net_change"),
        F.coalesce("_known_conv", F.lit(0)).cast(CONVERTED).alias("net_converted_change"),
        F.coalesce(F.sum("_known").over(so_far), F.lit(0)).cast(MONEY).alias("balance"),
        F.coalesce(F.sum("_known_conv").over(so_far), F.lit(0)).cast(CONVERTED).alias("converted_balance"),
        (F.row_number().over(series) == 1).alias("_starts"),
    )
    amounts = {"net_change": MONEY, "net_converted_change": CONVERTED, "balance": MONEY, "converted_balance": CONVERTED}
    row = F.struct("first_month", "last_month", *amounts)
    before = F.struct(
        span_first.alias("first_month"), F.add_months("first_month", -1).alias("last_month"),
        *[F.lit(0).cast(t).alias(c) for c, t in amounts.items()],
    )
    rows = F.when(F.col("_starts"), F.array(before, row)).otherwise(F.array(row))
    intervals = active.select(*SERIES, F.inline(rows)).where("first_month <= last_month")
    acct = classifications.select(
        F.col("source_relation").alias("_a_company"),
        F.col("account_id").alias("_a_id"),
        "account_number",
        "account_name",
        "is_sub_account",
        "parent_account_number",
        "parent_account_name",
        "account_type",
        "account_sub_type",
        "account_class",
        "financial_statement_helper",
    )
    same = (intervals["source_relation"] == acct["_a_company"]) & (intervals["account_id"] == acct["_a_id"])
    return intervals.join(acct, same, "left").drop("_a_company", "_a_id")


def balances_by_month(intervals: DataFrame, since: dt.date | str | None = None, until: dt.date | str | None = None) -> DataFrame:
    """One row per series and month of ``balance_intervals``, for the months from ``since`` to ``until`` only if given."""
    first, last = F.col("first_month"), F.col("last_month")
    if since is not None:
        first = F.greatest(first, F.trunc(F.lit(since).cast("date"), "month"))
    if until is not None:
        last = F.least(last, F.trunc(F.lit(until).cast("date"), "month"))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    rows = intervals.select("*", F.explode(months).alias("period_first_day"))
    is_bs = F.col("financial_statement_helper") == F.lit("balance_sheet")
    posted = F.col("period_first_day") == F.col("first_month")
    net = F.when(posted, F.col("net_change")).otherwise(F.lit(0)).cast(MONEY)
    net_conv = F.when(posted, F.col("net_converted_change")).otherwise(F.lit(0)).cast(CONVERTED)

    def carried(balance: Column, kind: DecimalType) -> Column:
        """Income-statement accounts carry no balance from month to month."""
        return F.when(is_bs, balance).otherwise(F.lit(0)).cast(kind)

    computed = {
        "date_year": F.trunc("period_first_day", "year"),
        "period_last_day": F.last_day("period_first_day"),
        "period_net_change": net,
        "period_beginning_balance": carried(F.col("balance") - net, MONEY),
        "period_ending_balance": carried(F.col("balance"), MONEY),
        "period_net_converted_change": net_conv,
        "period_beginning_converted_balance": carried(F.col("converted_balance") - net_conv, CONVERTED),
        "period_ending_converted_balance": carried(F.col("converted_balance"), CONVERTED),
        "account_ordinal": first_ordinal(F.col("account_class")),
    }
    return rows.select(*[(computed[c] if c in computed else F.col(c)).alias(c) for c in PERIOD_COLUMNS])


def ledger_period_balances(monthly: DataFrame, classifications: DataFrame) -> DataFrame:
    """Gap-filled monthly balances of the real account series, from ``stored_monthly_totals`` of the ledger."""
    return balances_by_month(balance_intervals(monthly, classifications))


def retained_earnings(balances: DataFrame) -> DataFrame:
    """One equity row per company and month holding cumulative net income.

    Net income is Revenue minus Expense net change; the ending balance
    accumulates per company with no year-end reset and the beginning balance
    is the previous month's ending (NULL in the first month).
    """
    zero, zero_c = F.lit(0).cast(MONEY), F.lit(0).cast(CONVERTED)
    cls = F.col("account_class")
    per_month = balances.groupBy("source_relation", "period_first_day").agg(
        (
            F.sum(F.when(cls == "Revenue", F.col("period_net_change")).otherwise(zero))
            - F.sum(F.when(cls == "Expense", F.col("period_net_change")).otherwise(zero))
        ).cast(MONEY).alias("period_net_change"),
        (
            F.sum(F.when(cls == "Revenue", F.col("period_net_converted_change")).otherwise(zero_c))
            - F.sum(F.when(cls == "Expense", F.col("period_net_converted_change")).otherwise(zero_c))
        ).cast(CONVERTED).alias("period_net_converted_change"),
    )
    w = Window.partitionBy("source_relation").orderBy("period_first_day")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = per_month.select(
        "*",
        F.sum(F.coalesce("period_net_change", zero)).over(running).cast(MONEY).alias("period_ending_balance"),
        F.sum(F.coalesce("period_net_converted_change", zero_c)).over(running).cast(CONVERTED)
        .alias("period_ending_converted_balance"),
    )
    out = out.select(
        "*",
        F.lag("period_ending_balance").over(w).alias("period_beginning_balance"),
        F.lag("period_ending_converted_balance").over(w).alias("period_beginning_converted_balance"),
    )
    rc = RETAINED_EARNINGS
    values = {
        "account_id": F.lit(rc["account_id"]),
        "account_number": F.lit(rc["account_number"]),
        "account_name": F.lit(rc["account_name"]),
        "is_sub_account": F.lit(False),
        "parent_account_number": F.lit(None).cast("string"),
        "parent_account_name": F.lit(None).cast("string"),
        "account_type": F.lit(rc["account_type"]),
        "account_sub_type": F.lit(rc["account_sub_type"]),
        "account_class": F.lit(rc["account_class"]),
        "class_id": F.lit(None).cast("string"),
        "financial_statement_helper": F.lit(rc["financial_statement_helper"]),
        "date_year": F.trunc("period_first_day", "year"),
        "period_last_day": F.last_day("period_first_day"),
        "account_ordinal": first_ordinal(F.lit(rc["account_class"])),
    }
    return out.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in PERIOD_COLUMNS])


def general_ledger_by_period(balances: DataFrame, earnings: DataFrame) -> DataFrame:
    """Balances of the real series plus the retained-earnings rows."""
    return balances.select(*PERIOD_COLUMNS).unionByName(earnings.select(*PERIOD_COLUMNS))

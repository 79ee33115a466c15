"""Reconciliation and data-quality checks.

Every check returns the offending rows, so an empty result means pass.
Comparisons between two sides are full outer joins on null-safe keys: a key
present on one side only is reported instead of slipping through as a NULL
gap.  All checks are grouped aggregations and joins; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.money import CONVERTED, MONEY
from ledgerloom.sources.schemas import ENTITIES

TOLERANCE = "0.01"


def _tol() -> Column:
    return F.lit(TOLERANCE).cast(MONEY)


def unbalanced_documents(postings: DataFrame) -> DataFrame:
    """Documents whose debit and credit totals differ by a cent or more."""
    zero = F.lit(0).cast(MONEY)
    sums = postings.groupBy("source_relation", "transaction_source", "transaction_id").agg(
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "debit", F.col("amount"))), zero).cast(MONEY)
        .alias("debit_total"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "credit", F.col("amount"))), zero).cast(MONEY)
        .alias("credit_total"),
    )
    gap = (F.col("debit_total") - F.col("credit_total")).cast(MONEY)
    return sums.select("*", gap.alias("gap")).where(F.abs(F.col("gap")) >= _tol())


def accounting_equation_check(balance_sheet: DataFrame) -> DataFrame:
    """Company-months where assets differ from liabilities plus equity."""
    zero = F.lit(0).cast(MONEY)
    cls = F.col("account_class")
    sums = balance_sheet.groupBy("source_relation", "calendar_date").agg(
        F.sum(F.when(cls == "Asset", F.col("amount")).otherwise(zero)).cast(MONEY).alias("assets"),
        F.sum(F.when(cls.isin("Liability", "Equity"), F.col("amount")).otherwise(zero)).cast(MONEY)
        .alias("liabilities_equity"),
    )
    gap = (F.col("assets") - F.col("liabilities_equity")).cast(MONEY)
    return sums.select("*", gap.alias("gap")).where(F.abs(F.col("gap")) >= _tol())


def _null_keys(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(checked_table, checked_column, NULL, 'null', count) per key column with NULLs."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("checked_column"), F.col(c).alias("row_count")) for c in cols]))
    )
    return stacked.where(F.col("row_count") > 0).select(
        F.lit(table).alias("checked_table"),
        "checked_column",
        F.lit(None).cast("string").alias("key_value"),
        F.lit("null").alias("problem"),
        F.col("row_count").cast("bigint"),
    )


def _repeated_keys(df: DataFrame, table: str, col: str) -> DataFrame:
    """(checked_table, checked_column, key, 'duplicate', count) per key that occurs more than once.

    Nearly all keys occur once, so counting them where the rows are read would
    fill memory with the keys of a whole file and shorten nothing.  They are
    dealt out first and counted in small parts.
    """
    keys = df.where(F.col(col).isNotNull()).select(col).repartition(col)
    dup = keys.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    return dup.where(F.col("row_count") > 1).select(
        F.lit(table).alias("checked_table"),
        F.lit(col).alias("checked_column"),
        F.col(col).cast("string").alias("key_value"),
        F.lit("duplicate").alias("problem"),
        F.col("row_count").cast("bigint"),
    )


def key_checks(staged: Mapping[str, DataFrame], general_ledger: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Missing entity keys in staged tables; missing or repeated surrogate keys in reports."""
    parts = []
    for table, df in staged.items():
        spec = ENTITIES[table]
        parts.append(_null_keys(df, table, [*spec.key_columns, "source_relation"]))
    parts.append(_null_keys(general_ledger, "general_ledger", ["unique_id"]))
    parts.append(_repeated_keys(general_ledger, "general_ledger", "unique_id"))
    parts.append(_null_keys(cash_flow, "cash_flow_statement", ["account_unique_id"]))
    parts.append(_repeated_keys(cash_flow, "cash_flow_statement", "account_unique_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _outer(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lval: str, rval: str
) -> DataFrame:
    """Full outer join of two keyed aggregates on null-safe keys, with a side label."""
    lk = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col(lval), F.lit(True).alias("_l"))
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(rval), F.lit(True).alias("_r"))
    cond = None
    for k in keys:
        c = lk[f"_l_{k}"].eqNullSafe(rk[f"_r_{k}"])
        cond = c if cond is None else cond & c
    j = lk.join(rk, cond, "full_outer")
    side = (
        F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), F.lit("both"))
        .when(F.col("_l").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return j.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys], lval, rval, side.alias("_side")
    )


def ledger_reconciliation(
    postings: DataFrame, general_ledger: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Signed amounts re-derived from the postings that disagree with the ledger.

    Per (company, document label, document, account): expected signs each leg
    by its account's normal side (unknown accounts negate), actual sums the
    ledger's ``adjusted_amount``.
    """
    keys = ["source_relation", "transaction_source", "transaction_id", "account_id"]
    normal = classifications.select("source_relation", "account_id", F.col("transaction_type").alias("_normal"))
    signed = dimension_join(postings, normal, ["source_relation", "account_id"])
    signed_amount = F.when(F.col("transaction_type") == F.col("_normal"), F.col("amount")).otherwise(-F.col("amount"))
    expected = signed.groupBy(*keys).agg(F.sum(signed_amount).cast(MONEY).alias("expected"))
    actual = general_ledger.groupBy(*keys).agg(F.sum("adjusted_amount").cast(MONEY).alias("actual"))
    j = _outer(expected, actual, keys, "expected", "actual")
    gap = (F.coalesce("expected", F.lit(0).cast(MONEY)) - F.coalesce("actual", F.lit(0).cast(MONEY))).cast(MONEY)
    side = F.when(F.col("_side") == "both", "both").when(F.col("_side") == "left_only", "postings_only").otherwise(
        "ledger_only"
    )
    out = j.select(*keys, "expected", "actual", gap.alias("gap"), side.alias("side"))
    return out.where((F.col("side") != "both") | (F.abs(F.col("gap")) >= _tol()))


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    keys = ["source_relation", "period_first_day"]
    j = _outer(expected, actual, keys, "expected", "actual")
    gap = (F.col("expected") - F.col("actual")).cast(MONEY)
    out = j.select(F.lit(name).alias("check_name"), *keys, "expected", "actual", gap.alias("gap"), "_side")
    return out.where((F.col("_side") != "both") | (F.abs(F.col("gap")) >= _tol())).drop("_side")


def _sum_by_month(df: DataFrame, month: str, value: str, alias: str) -> DataFrame:
    return df.groupBy("source_relation", F.col(month).alias("period_first_day")).agg(
        F.sum(value).cast(MONEY).alias(alias)
    )


def statement_reconciliation(
    balances: DataFrame, earnings: DataFrame, pnl: DataFrame, bs: DataFrame, cf: DataFrame
) -> DataFrame:
    """Monthly totals that disagree between the period balances and the statements."""
    bs_rows = balances.where(F.col("financial_statement_helper") == "balance_sheet").select(
        "source_relation", "period_first_day", "period_ending_balance"
    ).unionByName(earnings.select("source_relation", "period_first_day", "period_ending_balance"))
    is_rows = balances.where(F.col("financial_statement_helper") == "income_statement")
    checks = [
        _check(
            "balance_sheet",
            _sum_by_month(bs_rows, "period_first_day", "period_ending_balance", "expected"),
            _sum_by_month(bs, "calendar_date", "amount", "actual"),
        ),
        _check(
            "profit_and_loss",
            _sum_by_month(is_rows, "period_first_day", "period_net_change", "expected"),
            _sum_by_month(pnl, "calendar_date", "amount", "actual"),
        ),
        _check(
            "cash_flow",
            _sum_by_month(bs, "calendar_date", "amount", "expected"),
            _sum_by_month(cf, "cash_flow_period", "cash_ending_period", "actual"),
        ),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


LINE_KEYS = ["transaction_source", "source_relation", "transaction_type", "transaction_id", "transaction_line_id"]


def line_key_reconciliation(expenses: DataFrame, sales: DataFrame, combined: DataFrame) -> DataFrame:
    """Line keys found in only one of (expense + sales lines) and the combined report."""
    parts = expenses.select(*LINE_KEYS).unionByName(sales.select(*LINE_KEYS))
    whole = combined.select(*LINE_KEYS)
    return (
        parts.subtract(whole).withColumn("side", F.lit("parts_only"))
        .unionByName(whole.subtract(parts).withColumn("side", F.lit("combined_only")))
    )


SNAPSHOT_COLUMNS = [
    "unique_id",
    "source_relation",
    "transaction_id",
    "transaction_index",
    "transaction_date",
    "account_id",
    "class_id",
    "transaction_type",
    "transaction_source",
    "amount",
    "adjusted_amount",
    "adjusted_converted_amount",
]


def _before(rows: DataFrame, day: str | None, ignore_from: dt.date | str | None) -> DataFrame:
    """Rows dated before ``ignore_from``, undated ones included."""
    if day is None or ignore_from is None:
        return rows
    return rows.where(F.coalesce(F.col(day) < F.lit(ignore_from).cast("date"), F.lit(True)))


# Numbers that companies and months share when builds are compared.
PLACES = 4096


def changed_rows(
    old: DataFrame, new: DataFrame, *, exclude: Sequence[str] = (), day: str | None = None,
    ignore_from: dt.date | str | None = None, buckets: int = 256, output: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct rows found in only one of two builds of a report, with ``side`` 'old_only' or 'new_only'.

    Columns in ``exclude`` are not compared, and rows with a ``day`` on or after
    ``ignore_from`` are left out.  Rows are first summed up to one checksum per
    company, month and bucket, whatever their order.  Only buckets whose checksums
    differ are compared row by row, so unchanged months are read but never shuffled.
    Companies and months share ``PLACES`` numbers, which bounds the checksums.  The
    comparison moves each row once, with the columns of ``output`` (all by default)
    and a hash of the whole row.
    Both builds are read twice and should be stored tables.
    """
    columns = [c for c in old.columns if c not in exclude]
    output = list(columns if output is None else output)
    month = F.trunc(day, "month") if day else F.lit(None).cast("date")
    # a hash passes over missing values, so where they stand is part of it
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    place = F.pmod(F.xxhash64("source_relation", month), F.lit(PLACES))
    builds = [
        _before(rows, day, ignore_from).select(*output, place.alias("_place"), row_hash.alias("_hash"), F.lit(sign).alias("_build"))
        .withColumn("_part", F.col("_place") * buckets + F.pmod("_hash", F.lit(buckets))).drop("_place")
        for rows, sign in ((old, -1), (new, 1))
    ]
    both = builds[0].unionByName(builds[1])
    differing = both.groupBy("_part").agg(
        F.sum("_build").alias("n"), F.sum(F.col("_hash").cast("decimal(20,0)") * F.col("_build")).alias("checksum")
    ).where((F.col("n") != 0) | (F.col("checksum") != 0)).select("_part")
    found = both.join(F.broadcast(differing), "_part", "left_semi").groupBy(*output, "_hash").agg(
        F.min("_build").alias("_first"), F.max("_build").alias("_last")
    ).where(F.col("_first") == F.col("_last"))
    return found.select(*output, F.when(F.col("_first") < 0, "old_only").otherwise("new_only").alias("side"))


def snapshot_diff(
    old: DataFrame, new: DataFrame, exclude: Sequence[str] = ("running_balance", "running_converted_balance"),
    output: Sequence[str] = SNAPSHOT_COLUMNS, ignore_from: dt.date | str | None = None,
) -> DataFrame:
    """Distinct ledger rows found in only one of two builds, compared without ``exclude``."""
    return changed_rows(old, new, exclude=exclude, day="transaction_date", ignore_from=ignore_from, output=output).select("side", *output)


# Column that tells lines apart, and the amount, of each row-level report.
REPORT_LINES = {
    "general_ledger": ("transaction_index", "amount"),
    "expenses_sales_enhanced": ("transaction_line_id", "amount"),
    "ap_ar_enhanced": (None, "total_amount"),
}


def report_build_diff(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], exclude: Sequence[str] = (), ignore_from: dt.date | str | None = None
) -> DataFrame:
    """What differs between two builds of the row-level reports, named as in ``REPORT_LINES``, in common columns."""
    out = None
    for report, rows in old.items():
        line, amount = REPORT_LINES[report]
        day = "transaction_date" if "transaction_date" in rows.columns else None
        names = ("source_relation", "transaction_source", "transaction_type", "transaction_id")
        shown = [c for c in (*names, line, amount) if c in rows.columns]
        changed = changed_rows(rows, new[report], exclude=exclude, day=day, ignore_from=ignore_from, output=shown)
        text = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in names]
        part = changed.select(
            F.lit(report).alias("report"), "side", *text, (F.col(line) if line else F.lit(None)).cast("bigint").alias("line_index"),
            F.col(amount).cast(MONEY).alias("amount"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def amount_drift(old: Mapping[str, tuple[DataFrame, str, str]], new: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Monthly totals per report and company that drift by a cent or more between builds.

    ``old`` and ``new`` map a report name to (report rows, month column,
    measure column).
    """
    out = None
    for report in old:
        odf, omonth, oval = old[report]
        ndf, nmonth, nval = new[report]
        keys = ["source_relation", "period_first_day"]
        j = _outer(_sum_by_month(odf, omonth, oval, "old_total"), _sum_by_month(ndf, nmonth, nval, "new_total"),
                   keys, "old_total", "new_total")
        drift = (F.col("new_total") - F.col("old_total")).cast(MONEY)
        part = j.select(F.lit(report).alias("report"), *keys, "old_total", "new_total", drift.alias("drift"), "_side")
        part = part.where((F.col("_side") != "both") | (F.abs(F.col("drift")) >= _tol())).drop("_side")
        out = part if out is None else out.unionByName(part)
    return out


def _settled(rows: DataFrame, day: str, exclude_types: Sequence[str], ignore_from: dt.date | str | None) -> DataFrame:
    """Rows of a known account type that is not excluded, dated before ``ignore_from``."""
    kept = rows.where(F.col("account_type").isNotNull() & ~F.col("account_type").isin(*exclude_types))
    if ignore_from is None:
        return kept
    return kept.where(F.coalesce(F.col(day) < F.lit(ignore_from).cast("date"), F.lit(True)))


def _drifted(old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Keys in one side only, or with a measure that differs by a cent or more; ``old_`` and ``new_`` values side by side."""
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys], *[F.col(m).alias(f"old_{m}") for m in measures],
                   F.lit(True).alias("_old"))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(m).alias(f"new_{m}") for m in measures],
                   F.lit(True).alias("_new"))
    same = [F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}")) for k in keys]
    differs = F.col("_old").isNull() | F.col("_new").isNull()
    for m in measures:
        differs = differs | (F.abs(F.col(f"old_{m}") - F.col(f"new_{m}")) >= _tol())
    return o.join(n, same, "full_outer").where(differs).select(
        *[F.coalesce(f"_o_{k}", f"_n_{k}").alias(k) for k in keys],
        *[f"{side}_{m}" for m in measures for side in ("old", "new")],
    )


def ledger_transaction_drift(
    old: DataFrame, new: DataFrame, exclude_types: Sequence[str] = (), ignore_from: dt.date | str | None = None
) -> DataFrame:
    """Documents whose signed ledger amounts differ between two builds."""
    keys = ["source_relation", "transaction_source", "transaction_id"]

    def totals(entries: DataFrame) -> DataFrame:
        return _settled(entries, "transaction_date", exclude_types, ignore_from).groupBy(*keys).agg(
            F.coalesce(F.sum("adjusted_amount"), F.lit(0)).cast(MONEY).alias("amount"),
            F.coalesce(F.sum("adjusted_converted_amount"), F.lit(0)).cast(CONVERTED).alias("converted_amount"),
        )

    return _drifted(totals(old), totals(new), keys, ["amount", "converted_amount"])


def period_balance_drift(
    old: DataFrame, new: DataFrame, exclude_types: Sequence[str] = (), ignore_from: dt.date | str | None = None
) -> DataFrame:
    """Account series and months whose net change differs between two builds of the ledger by period."""
    keys = ["source_relation", "account_id", "class_id", "period_first_day"]

    def changes(by_period: DataFrame) -> DataFrame:
        return _settled(by_period, "period_first_day", exclude_types, ignore_from).select(
            *keys, F.col("period_net_change").alias("net_change"),
            F.col("period_net_converted_change").alias("net_converted_change"),
        )

    return _drifted(changes(old), changes(new), keys, ["net_change", "net_converted_change"])


def row_counts(reports: Mapping[str, DataFrame], alias: str) -> DataFrame:
    """One row per report with its row count, as a DataFrame (nothing collected)."""
    out = None
    for name, df in reports.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias(alias)).select(F.lit(name).alias("report"), alias)
        out = part if out is None else out.unionByName(part)
    return out


def row_count_drift(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Reports whose row count differs between two builds."""
    o = row_counts(old, "old_rows")
    n = row_counts(new, "new_rows")
    j = o.join(n, "report", "full_outer")
    return j.where(~F.col("old_rows").eqNullSafe(F.col("new_rows"))).select("report", "old_rows", "new_rows")


HOUR_US = 3_600_000_000


def source_freshness(raw: Mapping[str, DataFrame], now: dt.datetime | str | None = None) -> DataFrame:
    """Age of the newest synced row of each raw table; warn after 48 hours, error after 72.

    ``raw`` holds the raw tables with deleted and repeated rows still present.
    """
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    out = None
    for name, df in raw.items():
        part = df.agg(F.max("_synced").alias("max_synced")).select(F.lit(name).alias("source_table"), "max_synced")
        out = part if out is None else out.unionByName(part)
    age_us = F.unix_micros(now_col) - F.unix_micros(F.col("max_synced"))
    hours = ((age_us - F.pmod(age_us, F.lit(HOUR_US))) / F.lit(HOUR_US)).cast("bigint")
    status = (
        F.when(age_us > F.lit(72 * HOUR_US), F.lit("error"))
        .when(age_us > F.lit(48 * HOUR_US), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("source_table", "max_synced", hours.alias("age_hours"), status.alias("status"))


__all__ = [
    "accounting_equation_check",
    "amount_drift",
    "changed_rows",
    "key_checks",
    "ledger_reconciliation",
    "ledger_transaction_drift",
    "line_key_reconciliation",
    "period_balance_drift",
    "report_build_diff",
    "row_count_drift",
    "snapshot_diff",
    "source_freshness",
    "statement_reconciliation",
    "unbalanced_documents",
]

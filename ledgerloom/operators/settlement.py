"""What has been paid on each bill and invoice, and the payables and receivables report.

Payment lines are reduced to one row per settled document before they meet
the document headers: lines are de-duplicated and joined to their live
payment on the payment key (no hot values: a payment covers few documents),
then summed per document with map-side partial aggregation.  The header
join then runs on the document key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.money import CONVERTED, MONEY, convert

SETTLEMENT_COLUMNS = [
    "source_relation",
    "transaction_id",
    "doc_number",
    "party_id",
    "transaction_date",
    "due_date",
    "currency_id",
    "total_amount",
    "total_converted_amount",
    "current_balance",
    "initial_payment_date",
    "recent_payment_date",
    "total_current_payment",
    "total_current_converted_payment",
]

AP_AR_COLUMNS = [
    "source_relation",
    "transaction_type",
    "transaction_id",
    "doc_number",
    "transaction_with",
    "customer_vendor_name",
    "customer_vendor_balance",
    "customer_vendor_website",
    "total_amount",
    "total_converted_amount",
    "current_balance",
    "due_date",
    "is_overdue",
    "days_overdue",
    "initial_payment_date",
    "recent_payment_date",
    "total_current_payment",
    "total_current_converted_payment",
]


def _settlement(
    headers: DataFrame,
    header_key: str,
    party: str,
    payments: DataFrame,
    payment_key: str,
    payment_lines: DataFrame,
    line_doc_key: str,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    # Exact copies of a line are delivered now and then; keep one.  The
    # repartition on the payment key serves both the de-duplication and the
    # join to the payment, so the lines are shuffled once.
    lines = (
        payment_lines.where(F.col(line_doc_key).isNotNull())
        .repartition("source_relation", payment_key)
        .dropDuplicates(["source_relation", payment_key, "index"])
        .select("source_relation", payment_key, F.col(line_doc_key).alias("_doc"), "amount")
    )
    pays = payments.select("source_relation", payment_key, F.col("transaction_date").alias("_paid_on"),
                           F.col("exchange_rate").alias("_pay_rate"))
    paid = lines.join(pays, ["source_relation", payment_key], "inner")
    per_doc = paid.groupBy("source_relation", "_doc").agg(
        F.min("_paid_on").alias("initial_payment_date"),
        F.max("_paid_on").alias("recent_payment_date"),
        F.sum("amount").cast(MONEY).alias("_paid"),
        F.sum(convert("amount", "_pay_rate")).cast(CONVERTED).alias("_paid_conv"),
    )
    h = headers.select(
        "source_relation",
        F.col(header_key).alias("transaction_id"),
        "doc_number",
        F.col(party).alias("party_id"),
        "transaction_date",
        "due_date",
        "currency_id",
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        convert("total_amount", "exchange_rate").alias("total_converted_amount"),
        F.col("balance").cast(MONEY).alias("current_balance"),
        *[F.col(c).alias(f"_x_{c}") for c in extra],
    )
    out = h.join(
        per_doc.withColumnRenamed("_doc", "transaction_id"), ["source_relation", "transaction_id"], "left"
    )
    return out.select(
        *[c for c in SETTLEMENT_COLUMNS if c not in ("total_current_payment", "total_current_converted_payment")],
        F.coalesce("_paid", F.lit(0).cast(MONEY)).alias("total_current_payment"),
        F.coalesce("_paid_conv", F.lit(0).cast(CONVERTED)).alias("total_current_converted_payment"),
        *[f"_x_{c}" for c in extra],
    )


def bill_settlement(
    bills: DataFrame, bill_payments: DataFrame, bill_payment_lines: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per live bill with payments made on it, when and at which rates.

    ``extra`` header columns are carried as ``_x_<name>`` for the report.
    """
    return _settlement(bills, "bill_id", "vendor_id", bill_payments, "bill_payment_id", bill_payment_lines,
                       "bill_id", extra)


def invoice_settlement(
    invoices: DataFrame,
    payments: DataFrame,
    payment_lines: DataFrame,
    extra: tuple[str, ...] = (),
    estimates: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """One row per live invoice with payments received on it, when and at which rates.

    With ``estimates`` and ``links`` (invoice-to-estimate link rows) there is
    one row per invoice and linked estimate, the invoice's figures repeated on
    each, plus the estimate's status and total (0 without an estimate),
    converted at the estimate's rate.  Repeated link rows count once.
    """
    out = _settlement(invoices, "invoice_id", "customer_id", payments, "payment_id", payment_lines, "invoice_id",
                      extra)
    if estimates is None or links is None:
        return out
    linked = links.where(F.col("estimate_id").isNotNull()).select(
        "source_relation", F.col("invoice_id").alias("transaction_id"), "estimate_id"
    ).distinct()
    est = estimates.select(
        "source_relation", "estimate_id", F.col("transaction_status").alias("estimate_status"),
        F.col("total_amount").alias("_e_total"), F.col("exchange_rate").alias("_e_rate"),
    )
    total = F.coalesce(F.col("_e_total"), F.lit(0)).cast(MONEY)
    return (
        out.join(linked, ["source_relation", "transaction_id"], "left")
        .join(est, ["source_relation", "estimate_id"], "left")
        .withColumn("estimate_total_amount", total)
        .withColumn("estimate_total_converted_amount", convert(total, "_e_rate"))
        .drop("_e_total", "_e_rate")
    )


def ap_ar_enhanced(
    bill_rows: DataFrame,
    invoice_rows: DataFrame,
    vendors: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
    settings: LedgerSettings = DEFAULT_SETTINGS,
    departments: DataFrame | None = None,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """Bills and invoices with party details, payments and overdue status as of a date.

    Overdue means a non-zero balance (negative included) and a due date
    before ``as_of`` (today when not given).  Optional columns follow the
    fixed ones: estimate columns and delivery type when the invoice rows
    carry estimates, ``department_name`` with ``departments``, and the
    billing address (the vendor's for bills, the invoice's for invoices; the
    two address lines joined without a separator) with ``addresses``.
    """
    vend = vendors.select(
        F.col("source_relation").alias("_p_company"),
        F.col("vendor_id").alias("_p_id"),
        F.col("display_name").alias("customer_vendor_name"),
        F.col("balance").cast(MONEY).alias("customer_vendor_balance"),
        F.col("web_url").alias("customer_vendor_website"),
    )
    cust = customers.select(
        F.col("source_relation").alias("_p_company"),
        F.col("customer_id").alias("_p_id"),
        F.col("fully_qualified_name").alias("customer_vendor_name"),
        F.col("balance").cast(MONEY).alias("customer_vendor_balance"),
        F.col("website").alias("customer_vendor_website"),
    )
    key = ["source_relation", "transaction_id"]
    b = dimension_join(bill_rows, vend, ["source_relation", "party_id"], ["_p_company", "_p_id"], "left",
                       salt_by=key, settings=settings)
    b = b.withColumn("transaction_type", F.lit("bill")).withColumn("transaction_with", F.lit("vendor"))
    i = dimension_join(invoice_rows, cust, ["source_relation", "party_id"], ["_p_company", "_p_id"], "left",
                       salt_by=key, settings=settings)
    i = i.withColumn("transaction_type", F.lit("invoice")).withColumn("transaction_with", F.lit("customer"))
    extra_cols: list[str] = []
    if "estimate_id" in invoice_rows.columns:
        null = F.lit(None)
        b = (b.withColumn("estimate_id", null.cast("string")).withColumn("estimate_status", null.cast("string"))
             .withColumn("estimate_total_amount", null.cast(MONEY))
             .withColumn("estimate_total_converted_amount", null.cast(CONVERTED))
             .withColumn("delivery_type", null.cast("string")))
        i = i.withColumn("delivery_type", F.col("_x_delivery_type"))
        extra_cols += ["estimate_id", "estimate_status", "estimate_total_amount", "estimate_total_converted_amount",
                       "delivery_type"]
    if departments is not None:
        dept = departments.select(F.col("source_relation").alias("_d_company"), F.col("department_id").alias("_d_id"),
                                  F.col("fully_qualified_name").alias("department_name"))
        b = dimension_join(b, dept, ["source_relation", "_x_department_id"], ["_d_company", "_d_id"], "left",
                           salt_by=key, settings=settings)
        i = dimension_join(i, dept, ["source_relation", "_x_department_id"], ["_d_company", "_d_id"], "left",
                           salt_by=key, settings=settings)
        extra_cols.append("department_name")
    if addresses is not None:
        addr = addresses.select(
            F.col("source_relation").alias("_a_company"), F.col("address_id").alias("_a_id"),
            F.col("city").alias("customer_vendor_address_city"),
            F.col("country").alias("customer_vendor_address_country"),
            F.concat(F.col("line_1"), F.col("line_2")).alias("customer_vendor_address_line"),
        )
        vend_addr = vendors.select(F.col("source_relation").alias("_va_company"), F.col("vendor_id").alias("_va_id"),
                                   F.col("billing_address_id").alias("_x_billing_address_id"))
        b = dimension_join(b, vend_addr, ["source_relation", "party_id"], ["_va_company", "_va_id"], "left",
                           salt_by=key, settings=settings)
        b = dimension_join(b, addr, ["source_relation", "_x_billing_address_id"], ["_a_company", "_a_id"], "left",
                           salt_by=key, settings=settings)
        i = dimension_join(i, addr, ["source_relation", "_x_billing_address_id"], ["_a_company", "_a_id"], "left",
                           salt_by=key, settings=settings)
        extra_cols += ["customer_vendor_address_city", "customer_vendor_address_country", "customer_vendor_address_line"]
    both = b.unionByName(i, allowMissingColumns=True)
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    overdue = F.coalesce((F.col("current_balance") != 0) & (F.col("due_date") < as_of_col), F.lit(False))
    both = both.withColumn("is_overdue", overdue).withColumn(
        "days_overdue", F.when(overdue, F.datediff(as_of_col, F.col("due_date"))).otherwise(F.lit(0)).cast("int")
    )
    return both.select(*AP_AR_COLUMNS, *extra_cols)


def document_conversion(
    invoices: DataFrame, payments: DataFrame, bills: DataFrame, bill_payments: DataFrame
) -> DataFrame:
    """Totals of every live document header in the home currency."""
    parts = [
        ("invoice", invoices, "invoice_id"),
        ("payment", payments, "payment_id"),
        ("bill", bills, "bill_id"),
        ("bill_payment", bill_payments, "bill_payment_id"),
    ]
    out = None
    for kind, df, key in parts:
        p = df.select(
            F.lit(kind).alias("document_type"),
            "source_relation",
            F.col(key).alias("transaction_id"),
            "currency_id",
            "exchange_rate",
            F.col("total_amount").cast(MONEY).alias("total_amount"),
            convert("total_amount", "exchange_rate").alias("total_converted_amount"),
        )
        out = p if out is None else out.unionByName(p)
    return out


# First and last day overdue of each column of the aging report.
AGING_COLUMNS = {
    "not_due": (None, 0),
    "overdue_1_30": (1, 30),
    "overdue_31_60": (31, 60),
    "overdue_61_90": (61, 90),
    "overdue_over_90": (91, None),
}


def payables_receivables_aging(
    bill_rows: DataFrame,
    invoice_rows: DataFrame,
    vendors: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Open balances per party and currency, split by how long they are overdue on ``as_of`` (today by default).

    Negative balances count; a document without a due date is not due.  Names
    are joined after the sums, so the join sees one row per party and currency.
    """
    documents = bill_rows.withColumn("transaction_with", F.lit("vendor")).unionByName(
        invoice_rows.withColumn("transaction_with", F.lit("customer"))
    )
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    days = F.coalesce(F.datediff(as_of_col, F.col("due_date")), F.lit(0))
    sums = []
    for name, (first, last) in AGING_COLUMNS.items():
        within = (days >= first if first is not None else F.lit(True)) & (days <= last if last is not None else F.lit(True))
        sums.append(F.sum(F.when(within, F.col("current_balance")).otherwise(F.lit(0))).cast(MONEY).alias(name))
    key = ["source_relation", "transaction_with", "party_id", "currency_id"]
    aged = documents.where(F.col("current_balance") != 0).groupBy(*key).agg(
        F.count(F.lit(1)).alias("document_count"), *sums, F.sum("current_balance").cast(MONEY).alias("total_balance")
    )
    parties = vendors.select(
        "source_relation", F.lit("vendor").alias("transaction_with"), F.col("vendor_id").alias("party_id"),
        F.col("display_name").alias("party_name"),
    ).unionByName(customers.select(
        "source_relation", F.lit("customer").alias("transaction_with"), F.col("customer_id").alias("party_id"),
        F.col("fully_qualified_name").alias("party_name"),
    ))
    return aged.join(parties, key[:3], "left").select(
        *key, "party_name", "document_count", *AGING_COLUMNS, "total_balance"
    )


def estimate_billing(estimates: DataFrame, links: DataFrame, invoice_rows: DataFrame) -> DataFrame:
    """One row per live estimate with what its linked invoices billed and received.

    Repeated links count once.  An invoice linked to several estimates counts
    in full for each of them.
    """
    key = ["source_relation", "estimate_id"]
    billed = (
        links.select(*key, F.col("invoice_id").alias("transaction_id"))
        .distinct()
        .join(invoice_rows.withColumnRenamed("transaction_date", "_invoiced_on"), ["source_relation", "transaction_id"])
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("_invoices"),
            F.min("_invoiced_on").alias("first_invoice_date"),
            F.sum("total_converted_amount").cast(CONVERTED).alias("_invoiced"),
            F.sum("total_current_converted_payment").cast(CONVERTED).alias("_paid"),
        )
    )
    return estimates.join(billed, key, "left").select(
        *key,
        "doc_number",
        "customer_id",
        "transaction_date",
        F.col("transaction_status").alias("estimate_status"),
        F.col("total_amount").cast(MONEY).alias("estimate_total_amount"),
        convert("total_amount", "exchange_rate").alias("estimate_total_converted_amount"),
        F.coalesce("_invoices", F.lit(0)).cast("bigint").alias("invoice_count"),
        "first_invoice_date",
        F.coalesce("_invoiced", F.lit(0)).cast(CONVERTED).alias("invoiced_converted_amount"),
        F.coalesce("_paid", F.lit(0)).cast(CONVERTED).alias("paid_converted_amount"),
    )


def customer_payment_patterns(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """How fast and how punctually each customer pays, from the rows of ``invoice_settlement``.

    An invoice is settled once nothing is open and a payment is known; it took
    the days from its date to the last payment.  The median of a customer is
    exact: Spark merges counts of equal numbers of days, of which there are
    few, so a customer with very many invoices is no burden.
    """
    days = F.datediff("recent_payment_date", "transaction_date")
    settled = (F.col("current_balance") == 0) & F.col("recent_payment_date").isNotNull()
    late = settled & (F.col("recent_payment_date") > F.col("due_date"))
    totals = invoices.groupBy("source_relation", F.col("party_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.count_if(settled).alias("settled_count"), F.count_if(late).alias("late_count"),
        F.median(F.when(settled, days)).alias("median_days_to_pay"),
    )
    names = customers.select("source_relation", "customer_id", F.col("fully_qualified_name").alias("customer_name"))
    named = totals.join(names, ["source_relation", "customer_id"], "left")
    return named.select(
        "source_relation", "customer_id", "customer_name", "invoice_count", "settled_count", "late_count", "median_days_to_pay"
    )

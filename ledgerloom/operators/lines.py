"""Line-level expense and sales reports.

One signed row per document line with its account, dimensions and the line
and header amounts.  These views use their own account chains, different
from the posting rules, and always apply the document's exchange rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.money import CONVERTED, MONEY, QUANTITY, convert, convert_implied

LINE_COLUMNS = [
    "source_relation",
    "transaction_id",
    "transaction_line_id",
    "doc_number",
    "transaction_type",
    "transaction_date",
    "item_id",
    "item_quantity",
    "item_unit_price",
    "account_id",
    "class_id",
    "department_id",
    "customer_id",
    "vendor_id",
    "billable_status",
    "description",
    "amount",
    "converted_amount",
    "total_amount",
    "total_converted_amount",
]

ENHANCED_COLUMNS = [
    "transaction_source",
    "source_relation",
    "transaction_id",
    "transaction_line_id",
    "doc_number",
    "transaction_type",
    "transaction_date",
    "item_id",
    "item_quantity",
    "item_unit_price",
    "account_id",
    "account_name",
    "account_sub_type",
    "account_number",
    "parent_account_number",
    "class_id",
    "department_id",
    "customer_id",
    "customer_name",
    "customer_website",
    "vendor_id",
    "vendor_name",
    "billable_status",
    "description",
    "amount",
    "converted_amount",
    "total_amount",
    "total_converted_amount",
]

LINE_KEY = ["source_relation", "transaction_id", "transaction_line_id"]


def _item_lookup(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("source_relation").alias("it_company"),
        F.col("item_id").alias("it_item_id"),
        F.col("income_account_id").alias("it_income"),
        F.col("expense_account_id").alias("it_expense"),
        F.col("asset_account_id").alias("it_asset"),
        F.col("name").alias("it_name"),
    )


def bill_expense_lines(
    bills: DataFrame, bill_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per line of every live bill, positive amounts."""
    h = bills.select(
        "source_relation",
        F.col("bill_id").alias("transaction_id"),
        "doc_number",
        "transaction_date",
        "department_id",
        "vendor_id",
        "exchange_rate",
        "total_amount",
    )
    lines = bill_lines.withColumnRenamed("bill_id", "transaction_id").withColumnRenamed("index", "transaction_line_id")
    j = lines.join(h, ["source_relation", "transaction_id"], "inner")
    j = dimension_join(
        j, _item_lookup(items), ["source_relation", "item_expense_item_id"], ["it_company", "it_item_id"], "left",
        salt_by=LINE_KEY, settings=settings,
    )
    return j.select(
        "source_relation",
        "transaction_id",
        "transaction_line_id",
        "doc_number",
        F.lit("bill").alias("transaction_type"),
        "transaction_date",
        F.lit(None).cast("string").alias("item_id"),
        F.lit(None).cast(QUANTITY).alias("item_quantity"),
        F.lit(None).cast(MONEY).alias("item_unit_price"),
        F.coalesce("account_expense_account_id", "it_expense").alias("account_id"),
        F.col("account_expense_class_id").alias("class_id"),
        "department_id",
        F.coalesce("account_expense_customer_id", "item_expense_customer_id").alias("customer_id"),
        "vendor_id",
        F.coalesce("account_expense_billable_status", "item_expense_billable_status").alias("billable_status"),
        F.coalesce("description", "it_name").alias("description"),
        F.col("amount").cast(MONEY).alias("amount"),
        convert("amount", "exchange_rate").alias("converted_amount"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        convert("total_amount", "exchange_rate").alias("total_converted_amount"),
    )


def invoice_sales_lines(
    invoices: DataFrame, invoice_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per line of every live invoice, subtotal and discount lines included."""
    h = invoices.select(
        "source_relation",
        F.col("invoice_id").alias("transaction_id"),
        "doc_number",
        "transaction_date",
        "department_id",
        "customer_id",
        "exchange_rate",
        "total_amount",
    )
    lines = (
        invoice_lines.withColumnRenamed("invoice_id", "transaction_id")
        .withColumnRenamed("index", "transaction_line_id")
        .withColumn("_item_key", F.coalesce("sales_item_item_id", "item_id"))
    )
    j = lines.join(h, ["source_relation", "transaction_id"], "inner")
    j = dimension_join(
        j, _item_lookup(items), ["source_relation", "_item_key"], ["it_company", "it_item_id"], "left",
        salt_by=LINE_KEY, settings=settings,
    )
    # The line's own account, else the item's income, expense, asset account.
    account = F.coalesce("account_id", "it_income", "it_expense", "it_asset")
    return j.select(
        "source_relation",
        "transaction_id",
        "transaction_line_id",
        "doc_number",
        F.lit("invoice").alias("transaction_type"),
        "transaction_date",
        F.col("_item_key").alias("item_id"),
        F.coalesce("quantity", "sales_item_quantity").cast(QUANTITY).alias("item_quantity"),
        F.col("sales_item_unit_price").cast(MONEY).alias("item_unit_price"),
        account.alias("account_id"),
        F.coalesce("discount_class_id", "sales_item_class_id").alias("class_id"),
        "department_id",
        "customer_id",
        F.lit(None).cast("string").alias("vendor_id"),
        F.lit(None).cast("string").alias("billable_status"),
        "description",
        F.col("amount").cast(MONEY).alias("amount"),
        convert("amount", "exchange_rate").alias("converted_amount"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        convert("total_amount", "exchange_rate").alias("total_converted_amount"),
    )


def _enrich(
    lines: DataFrame,
    classifications: DataFrame,
    account_filter,
    customers: DataFrame,
    vendors: DataFrame | None,
    source: str,
    settings: LedgerSettings,
) -> DataFrame:
    acct = classifications.where(account_filter).select(
        F.col("source_relation").alias("_a_company"),
        F.col("account_id").alias("_a_id"),
        "account_name",
        "account_sub_type",
        "account_number",
        "parent_account_number",
    )
    j = dimension_join(lines, acct, ["source_relation", "account_id"], ["_a_company", "_a_id"], "inner",
                       salt_by=LINE_KEY, settings=settings)
    cust = customers.select(
        F.col("source_relation").alias("_c_company"),
        F.col("customer_id").alias("_c_id"),
        F.col("fully_qualified_name").alias("customer_name"),
        F.col("website").alias("customer_website"),
    )
    j = dimension_join(j, cust, ["source_relation", "customer_id"], ["_c_company", "_c_id"], "left",
                       salt_by=LINE_KEY, settings=settings)
    if vendors is not None:
        vend = vendors.select(
            F.col("source_relation").alias("_v_company"),
            F.col("vendor_id").alias("_v_id"),
            F.col("display_name").alias("vendor_name"),
        )
        j = dimension_join(j, vend, ["source_relation", "vendor_id"], ["_v_company", "_v_id"], "left",
                           salt_by=LINE_KEY, settings=settings)
    else:
        j = j.withColumn("vendor_name", F.lit(None).cast("string"))
    return j.withColumn("transaction_source", F.lit(source)).select(*ENHANCED_COLUMNS)


def expense_lines(
    bill_lines_view: DataFrame,
    classifications: DataFrame,
    customers: DataFrame,
    vendors: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bill lines on accounts classified Expense, with account and party details."""
    return _enrich(bill_lines_view, classifications, F.col("account_class") == F.lit("Expense"), customers,
                   vendors, "expense", settings)


def sales_lines(
    invoice_lines_view: DataFrame,
    classifications: DataFrame,
    customers: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Invoice lines on accounts whose type is exactly Income, with account and customer details."""
    return _enrich(invoice_lines_view, classifications, F.col("account_type") == F.lit("Income"), customers,
                   None, "sales", settings)


def expenses_sales_enhanced(expenses: DataFrame, sales: DataFrame) -> DataFrame:
    """Expense lines stacked on sales lines."""
    return expenses.select(*ENHANCED_COLUMNS).unionByName(sales.select(*ENHANCED_COLUMNS))


# Line views of the document kinds that are off by default ----------------------

def _header_select(header: DataFrame, key: str, extra: list[str]) -> DataFrame:
    return header.select("source_relation", F.col(key).alias("transaction_id"), *extra)


def _line_rows(header: DataFrame, key: str, extra: list[str], lines_df: DataFrame) -> DataFrame:
    lines_df = lines_df.withColumnRenamed(key, "transaction_id").withColumnRenamed("index", "transaction_line_id")
    return lines_df.join(_header_select(header, key, extra), ["source_relation", "transaction_id"], "inner")


def _line_select(j: DataFrame, kind: str, *, sign, total_sign, rate, **cols) -> DataFrame:
    null = {
        "doc_number": F.lit(None).cast("string"), "item_id": F.lit(None).cast("string"),
        "item_quantity": F.lit(None).cast(QUANTITY), "item_unit_price": F.lit(None).cast(MONEY),
        "class_id": F.lit(None).cast("string"), "department_id": F.lit(None).cast("string"),
        "customer_id": F.lit(None).cast("string"), "vendor_id": F.lit(None).cast("string"),
        "billable_status": F.lit(None).cast("string"), "description": F.lit(None).cast("string"),
    }
    null.update(cols)
    amount = (F.col("amount") * sign).cast(MONEY)
    total = (F.col("total_amount") * total_sign).cast(MONEY)
    out = {
        "transaction_type": F.lit(kind),
        "amount": amount,
        "converted_amount": rate(amount),
        "total_amount": total,
        "total_converted_amount": rate(total),
        **null,
    }
    return j.select(*[(out[c] if c in out else F.col(c)).alias(c) for c in LINE_COLUMNS])


def _at_rate(rate_col: str):
    return lambda c: convert(c, rate_col)


def purchase_lines(
    purchases: DataFrame, purchase_lines_df: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Purchase lines; refunds (credit purchases) are negative, their totals too."""
    j = _line_rows(purchases, "purchase_id", ["doc_number", "transaction_date", "department_id", "customer_id",
                                              "vendor_id", "exchange_rate", "total_amount", "credit"],
                   purchase_lines_df)
    j = dimension_join(j, _item_lookup(items), ["source_relation", "item_expense_item_id"],
                       ["it_company", "it_item_id"], "left", salt_by=LINE_KEY, settings=settings)
    sign = F.when(F.coalesce(F.col("credit"), F.lit(False)), F.lit(-1)).otherwise(F.lit(1))
    return _line_select(
        j, "purchase", sign=sign, total_sign=sign, rate=_at_rate("exchange_rate"),
        doc_number=F.col("doc_number"),
        account_id=F.coalesce("account_expense_account_id", "it_expense"),
        class_id=F.col("account_expense_class_id"),
        department_id=F.col("department_id"),
        customer_id=F.coalesce("customer_id", "account_expense_customer_id", "item_expense_customer_id"),
        vendor_id=F.col("vendor_id"),
        billable_status=F.coalesce("account_expense_billable_status", "item_expense_billable_status"),
        description=F.coalesce("description", "it_name"),
    )


def journal_entry_lines(entries: DataFrame, entry_lines: DataFrame) -> DataFrame:
    """Journal lines; credit lines are negative, header totals are not; amounts may be NULL."""
    j = _line_rows(entries, "journal_entry_id", ["doc_number", "transaction_date", "exchange_rate", "total_amount"],
                   entry_lines.withColumnRenamed("customer_id", "_l_customer").withColumnRenamed("vendor_id", "_l_vendor")
                   .withColumnRenamed("class_id", "_l_class").withColumnRenamed("department_id", "_l_department"))
    sign = F.when(F.lower(F.col("posting_type")) == "credit", F.lit(-1)).otherwise(F.lit(1))
    return _line_select(
        j, "journal_entry", sign=sign, total_sign=F.lit(1), rate=_at_rate("exchange_rate"),
        doc_number=F.col("doc_number"), account_id=F.col("account_id"), class_id=F.col("_l_class"),
        department_id=F.col("_l_department"), customer_id=F.col("_l_customer"), vendor_id=F.col("_l_vendor"),
        billable_status=F.col("billable_status"), description=F.col("description"),
    )


def deposit_lines(deposits: DataFrame, deposit_lines_df: DataFrame) -> DataFrame:
    """Deposit lines at the deposit's implied rate (home total / total)."""
    j = _line_rows(deposits, "deposit_id", ["transaction_date", "department_id", "total_amount",
                                            "home_total_amount"], deposit_lines_df)

    def implied(c):
        return convert_implied(c, "total_amount", "home_total_amount")

    return _line_select(
        j, "deposit", sign=F.lit(1), total_sign=F.lit(1), rate=implied,
        account_id=F.col("deposit_account_id"), class_id=F.col("deposit_class_id"),
        department_id=F.col("department_id"), customer_id=F.col("deposit_customer_id"),
        description=F.col("description"),
    )


def vendor_credit_lines(
    credits: DataFrame, credit_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Vendor credit lines, negative, totals too."""
    j = _line_rows(credits, "vendor_credit_id", ["doc_number", "transaction_date", "department_id", "vendor_id",
                                                 "exchange_rate", "total_amount"], credit_lines)
    j = dimension_join(j, _item_lookup(items), ["source_relation", "item_expense_item_id"],
                       ["it_company", "it_item_id"], "left", salt_by=LINE_KEY, settings=settings)
    return _line_select(
        j, "vendor_credit", sign=F.lit(-1), total_sign=F.lit(-1), rate=_at_rate("exchange_rate"),
        doc_number=F.col("doc_number"),
        account_id=F.coalesce("account_expense_account_id", "it_expense"),
        class_id=F.coalesce("account_expense_class_id", "item_expense_class_id"),
        department_id=F.col("department_id"),
        customer_id=F.coalesce("account_expense_customer_id", "item_expense_customer_id"),
        vendor_id=F.col("vendor_id"),
        billable_status=F.coalesce("account_expense_billable_status", "item_expense_billable_status"),
        description=F.coalesce("description", "it_name"),
    )


def _sales_side_lines(header, key, kind, lines_df, items, settings, account, sign):
    j = _line_rows(header, key, ["doc_number", "transaction_date", "department_id", "customer_id", "class_id",
                                 "exchange_rate", "total_amount"], lines_df.withColumnRenamed("class_id", "_l_class"))
    j = dimension_join(j, _item_lookup(items), ["source_relation", "sales_item_item_id"],
                       ["it_company", "it_item_id"], "left", salt_by=LINE_KEY, settings=settings)
    return _line_select(
        j, kind, sign=sign, total_sign=sign, rate=_at_rate("exchange_rate"),
        doc_number=F.col("doc_number"),
        item_id=F.col("sales_item_item_id"),
        item_quantity=F.col("sales_item_quantity").cast(QUANTITY),
        item_unit_price=F.col("sales_item_unit_price").cast(MONEY),
        account_id=account,
        class_id=F.col("class_id"),
        department_id=F.col("department_id"),
        customer_id=F.col("customer_id"),
        description=F.col("description"),
    )


def sales_receipt_lines(
    receipts: DataFrame, receipt_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sales receipt lines on the item's income, asset or expense account (the line's own account is not used)."""
    return _sales_side_lines(receipts, "sales_receipt_id", "sales_receipt", receipt_lines, items, settings,
                             F.coalesce("it_income", "it_asset", "it_expense"), F.lit(1))


def refund_receipt_lines(
    refunds: DataFrame, refund_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refund receipt lines, negative, totals too; quantities keep their sign."""
    return _sales_side_lines(refunds, "refund_receipt_id", "refund_receipt", refund_lines, items, settings,
                             F.coalesce("sales_item_account_id", "it_asset", "it_income", "it_expense"), F.lit(-1))


def credit_memo_lines(
    memos: DataFrame, memo_lines: DataFrame, items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Credit memo lines, negative, totals too; quantities keep their sign."""
    return _sales_side_lines(memos, "credit_memo_id", "credit_memo", memo_lines, items, settings,
                             F.coalesce("sales_item_account_id", "it_income", "it_asset", "it_expense"), F.lit(-1))


def with_department_names(
    rows: DataFrame, departments: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``department_name``, the full name of the row's live department."""
    names = departments.select("source_relation", "department_id", F.col("fully_qualified_name").alias("department_name"))
    return dimension_join(rows, names, ["source_relation", "department_id"], settings=settings)


def customer_margins(enhanced: DataFrame) -> DataFrame:
    """Sales, expenses and margin per customer; a customer's jobs, named ``customer:job``, count for the customer too.

    Lines are summed up per full name first, so that only these few rows are
    repeated for the names above them.
    """
    part = lambda source: F.when(F.col("transaction_source") == source, F.col("converted_amount"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(CONVERTED)
    sums = enhanced.groupBy("source_relation", F.col("customer_name").alias("full_name")).agg(
        F.count(F.lit(1)).alias("line_count"), total(part("sales")).alias("sales"), total(part("expense")).alias("expenses"))
    words = F.split("full_name", ":")
    names = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), ":"))
    named = sums.withColumn("customer_name", F.explode(F.coalesce(names, F.array(F.lit(None).cast("string")))))
    return named.groupBy("source_relation", "customer_name").agg(
        F.sum("line_count").alias("line_count"), total("sales").alias("sales_amount"), total("expenses").alias("expense_amount"),
        total(F.col("sales") - F.col("expenses")).alias("margin_amount"),
    )


def department_totals(
    enhanced: DataFrame, departments: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monthly expenses and sales per department and document kind."""
    key = ["source_relation", "department_id", "transaction_source", "transaction_type", "period_first_day"]
    totals = enhanced.withColumn("period_first_day", F.trunc("transaction_date", "month").cast("date")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce(F.sum("converted_amount"), F.lit(0)).cast(CONVERTED).alias("converted_amount"),
    )
    named = with_department_names(totals, departments, settings)
    return named.select(*key[:2], "department_name", *key[2:], "line_count", "amount", "converted_amount")

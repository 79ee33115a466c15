"""Double-entry posting rules, one function per document kind.

Each rule joins a document's lines to its live header (a shuffle join on
the document key, which has no hot values), looks items and control accounts
up through broadcast joins of checked size, and emits a debit and a credit
leg per posting row.  The fallback chains are kept as literal lists beside
each rule because the kinds differ by a rung or an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.legs import conform_postings, emit_legs
from ledgerloom.functions.money import CONVERTED, convert_with_home, convert_implied
from ledgerloom.operators.accounts import control_lookup
from ledgerloom.sources.staging import latest_versions

ITEM_FIELDS = [
    "income_account_id",
    "expense_account_id",
    "asset_account_id",
    "parent_income_account_id",
    "parent_expense_account_id",
]


def _items(items_pa: DataFrame, prefix: str) -> DataFrame:
    return items_pa.select(
        F.col("source_relation").alias(f"{prefix}company"),
        F.col("item_id").alias(f"{prefix}item_id"),
        *[F.col(c).alias(f"{prefix}{c}") for c in ITEM_FIELDS],
    )


def _with_item(df: DataFrame, items_pa: DataFrame, item_key: Column, settings: LedgerSettings) -> DataFrame:
    """Left-join the line's item (and its parent's accounts) as ``it_*`` columns."""
    keyed = df.withColumn("_item_key", item_key)
    out = dimension_join(
        keyed,
        _items(items_pa, "it_"),
        ["source_relation", "_item_key"],
        ["it_company", "it_item_id"],
        "left",
        salt_by=["source_relation", "_doc_id", "index"],
        settings=settings,
    )
    return out.drop("_item_key")


def _with_control(df: DataFrame, control: DataFrame, role: str, currency: str) -> DataFrame:
    """Left-join the control account of ``role`` for the row's company and currency.

    The control table has one row per company, currency and role, a size fixed
    by the chart of accounts, so it is always broadcast.
    """
    look = control_lookup(control, role)
    return df.join(
        F.broadcast(look),
        (df["source_relation"] == look["_c_company"]) & (df[currency] == look["_c_currency"]),
        "left",
    ).drop("_c_company", "_c_currency")


def _header(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return df.select(F.col("source_relation"), F.col(key).alias("_doc_id"), *[F.col(c).alias(f"h_{c}") for c in cols])


INVOICE_HEADER_FIELDS = [
    "transaction_date", "currency_id", "exchange_rate", "customer_id", "class_id", "department_id", "created_at",
    "updated_at", "total_amount",
]


def invoice_headers(invoices: DataFrame) -> DataFrame:
    """Header fields the invoice rules use, keyed by (source_relation, _doc_id)."""
    return _header(invoices, "invoice_id", INVOICE_HEADER_FIELDS)


def invoice_postings(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    items_pa: DataFrame,
    control: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
    bundles: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Legs of every posting line of every live invoice.

    Sales credit the line's account against receivables; discount lines are
    reversed (debit the line account, credit receivables) and labelled
    'invoice discount'.  Subtotal lines and lines with no resolvable kind post
    nothing.

    With ``bundles`` = (bundle components, bundle income accounts) each line
    is expanded into its components (matched on the line's index); see
    ``expand_bundles``.
    """
    lines = invoice_lines.withColumnRenamed("invoice_id", "_doc_id")
    j = lines.join(invoice_headers(invoices), ["source_relation", "_doc_id"], "inner")
    if bundles is not None:
        return post_invoice_lines(expand_bundles(j, *bundles, settings), items_pa, control, settings, bundled=True)
    return post_invoice_lines(j, items_pa, control, settings)


def expand_bundles(
    j: DataFrame, components: DataFrame, bundle_accounts: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Invoice lines (joined to headers) expanded into their bundle components.

    A component's index, amount, account and class win over its line's.  A
    line whose item is a bundle sells that bundle, and posts 0 when its
    invoice's total is 0.  ``_parent_index``
    keeps the line's own index so that keys stay unique when a component's
    index equals another line's.  Components join on the document key and
    line index, a key without hot values; bundle accounts (one row per
    bundle) are broadcast after a size check.
    """
    comp = components.select(
        F.col("source_relation").alias("_b_company"), F.col("invoice_id").alias("_b_doc"),
        F.col("invoice_line_index").alias("_b_line"), F.col("index").alias("_b_index"),
        F.col("amount").alias("_b_amount"), F.col("account_id").alias("_b_account"),
        F.col("class_id").alias("_b_class"),
    )
    cond = (
        (j["source_relation"] == comp["_b_company"]) & (j["_doc_id"] == comp["_b_doc"])
        & (j["index"] == comp["_b_line"])
    )
    x = j.join(comp, cond, "left").drop("_b_company", "_b_doc", "_b_line")
    sold = bundle_accounts.select("source_relation", F.col("bundle_id").alias("_sold"), "bundle_account_id", F.lit(True).alias("_is_bundle"))
    x = dimension_join(x.withColumn("_item", F.coalesce("sales_item_item_id", "item_id")), sold, ["source_relation", "_item"],
                       ["source_relation", "_sold"], salt_by=["source_relation", "_doc_id", "index"], settings=settings)
    zero_total = F.col("_is_bundle") & (F.col("h_total_amount") == 0)
    return (
        x.withColumn("_parent_index", F.when(F.col("_b_index").isNotNull(), F.col("index")))
        .withColumn("amount", F.when(zero_total, F.col("h_total_amount")).otherwise(
            F.coalesce("_b_amount", "amount")))
        .withColumn("index", F.coalesce("_b_index", "index"))
    )


def post_invoice_lines(
    j: DataFrame, items_pa: DataFrame, control: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS,
    bundled: bool = False,
) -> DataFrame:
    """Posting rules for invoice lines already joined to their header (``h_*`` columns).

    ``bundled`` lines come from ``expand_bundles`` and use the longer account
    chain (component account first, bundle income account before the
    discount account).
    """
    j = _with_item(j, items_pa, F.coalesce(F.col("sales_item_item_id"), F.col("item_id")), settings)

    # A line without detail_type is a sale when any income-side account
    # resolves, else a discount when it names a discount account.
    sale_chain = [F.col("account_id"), F.col("sales_item_account_id"), F.col("it_parent_income_account_id"),
                  F.col("it_income_account_id")]
    if bundled:
        sale_chain = [F.col("_b_account"), *sale_chain, F.col("bundle_account_id")]
    kind = (
        F.when(F.col("detail_type").isNotNull(), F.col("detail_type"))
        .when(F.coalesce(*sale_chain).isNotNull(), F.lit("sale"))
        .when(F.col("discount_account_id").isNotNull(), F.lit("discount"))
    )
    j = j.withColumn("_kind", kind).where(
        F.col("_kind").isNotNull() & (F.col("_kind") != F.lit("SubTotalLineDetail"))
    )
    j = _with_control(j, control, "AR", "h_currency_id")
    is_discount = F.col("_kind").isin("DiscountLineDetail", "discount")
    # Account of the line: own account, sales-item account, item income, discount account.
    line_account = F.coalesce(
        F.col("account_id"), F.col("sales_item_account_id"), F.col("it_income_account_id"),
        F.col("discount_account_id"),
    )
    class_id = F.coalesce(F.col("sales_item_class_id"), F.col("discount_class_id"), F.col("h_class_id"))
    if bundled:
        # Component account, own account, sales-item account, parent item
        # income, item income, bundle income account, discount account.
        line_account = F.coalesce(
            F.col("_b_account"), F.col("account_id"), F.col("sales_item_account_id"),
            F.col("it_parent_income_account_id"), F.col("it_income_account_id"), F.col("bundle_account_id"),
            F.col("discount_account_id"),
        )
        class_id = F.coalesce(F.col("_b_class"), class_id)
    ar = F.col("_ar_account_id")
    legs = emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=F.when(is_discount, line_account).otherwise(ar),
        credit_account=F.when(is_discount, ar).otherwise(line_account),
        transaction_source=F.when(is_discount, F.lit("invoice discount")).otherwise(F.lit("invoice")),
        customer_id=F.col("h_customer_id"),
        class_id=class_id,
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
        parent_index=F.col("_parent_index") if bundled else None,
    )
    return legs


def payment_postings(
    payments: DataFrame, control: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One pair of legs per live customer payment: deposit account against receivables."""
    j = _with_control(payments, control, "AR", "currency_id")
    return emit_legs(
        j,
        transaction_id=F.col("payment_id"),
        index=F.lit(0),
        transaction_date=F.col("transaction_date"),
        amount=F.col("total_amount"),
        converted_amount=convert_with_home("total_amount", "exchange_rate", "currency_id", settings.home_currency),
        debit_account=F.col("deposit_to_account_id"),
        credit_account=F.coalesce(F.col("receivable_account_id"), F.col("_ar_account_id")),
        transaction_source=F.lit("payment"),
        customer_id=F.col("customer_id"),
        created_at=F.col("created_at"),
        updated_at=F.col("updated_at"),
    )


def bill_postings(
    bills: DataFrame, bill_lines: DataFrame, items_pa: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Legs of every line of every live bill: expense or asset against payables."""
    h = _header(
        bills,
        "bill_id",
        ["transaction_date", "currency_id", "exchange_rate", "vendor_id", "payable_account_id", "department_id",
         "created_at", "updated_at"],
    )
    lines = bill_lines.withColumnRenamed("bill_id", "_doc_id")
    j = lines.join(h, ["source_relation", "_doc_id"], "inner")
    j = _with_item(j, items_pa, F.col("item_expense_item_id"), settings)
    # Expense side: line account, item asset, item expense, parent expense,
    # parent income, item income.
    debit = F.coalesce(
        F.col("account_expense_account_id"), F.col("it_asset_account_id"), F.col("it_expense_account_id"),
        F.col("it_parent_expense_account_id"), F.col("it_parent_income_account_id"), F.col("it_income_account_id"),
    )
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=debit,
        credit_account=F.col("h_payable_account_id"),
        transaction_source=F.lit("bill"),
        customer_id=F.coalesce(F.col("account_expense_customer_id"), F.col("item_expense_customer_id")),
        vendor_id=F.col("h_vendor_id"),
        class_id=F.coalesce(F.col("item_expense_class_id"), F.col("account_expense_class_id")),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def bill_payment_postings(
    bill_payments: DataFrame, control: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One pair of legs per live bill payment: payables against the paying card or bank."""
    j = _with_control(bill_payments, control, "AP", "currency_id")
    return emit_legs(
        j,
        transaction_id=F.col("bill_payment_id"),
        index=F.lit(0),
        transaction_date=F.col("transaction_date"),
        amount=F.col("total_amount"),
        converted_amount=convert_with_home("total_amount", "exchange_rate", "currency_id", settings.home_currency),
        debit_account=F.col("_ap_account_id"),
        credit_account=F.coalesce(F.col("credit_card_account_id"), F.col("check_bank_account_id")),
        transaction_source=F.lit("bill payment"),
        vendor_id=F.col("vendor_id"),
        department_id=F.col("department_id"),
        created_at=F.col("created_at"),
        updated_at=F.col("updated_at"),
    )


def union_postings(parts: list[DataFrame]) -> DataFrame:
    """Bag union of posting sets, nothing removed or added.

    When any set carries ``_parent_index`` (expanded bundle components), the
    union keeps it, NULL for the other sets.
    """
    keep = any("_parent_index" in p.columns for p in parts)
    out = conform_postings(parts[0], keep)
    for p in parts[1:]:
        out = out.unionByName(conform_postings(p, keep))
    return out


# Document kinds that are off by default ---------------------------------------

def _sales_line_filter() -> Column:
    """Sales-side lines that carry a discount account, a sales account or an item."""
    return (
        F.col("discount_account_id").isNotNull()
        | F.col("sales_item_account_id").isNotNull()
        | F.col("sales_item_item_id").isNotNull()
    )


def _joined(header: DataFrame, key: str, fields: list[str], lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed(key, "_doc_id").join(_header(header, key, fields), ["source_relation", "_doc_id"],
                                                        "inner")


def credit_card_payment_postings(
    payments: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Card payments: debit the card account, credit the paying bank account.

    Each payment's latest version (by ``updated_at``) is posted unless it is
    deleted; older versions never post.  The window is partitioned by company
    and payment, so a partition holds the versions of one payment.
    """
    latest = latest_versions(payments, ["source_relation", "credit_card_payment_id"], ["updated_at", "_synced"])
    latest = latest.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return emit_legs(
        latest,
        transaction_id=F.col("credit_card_payment_id"),
        index=F.lit(0),
        transaction_date=F.col("transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "exchange_rate", "currency_id", settings.home_currency),
        debit_account=F.col("credit_card_account_id"),
        credit_account=F.col("bank_account_id"),
        transaction_source=F.lit("credit card payment"),
        created_at=F.col("created_at"),
        updated_at=F.col("updated_at"),
    )


def credit_memo_postings(
    memos: DataFrame, memo_lines: DataFrame, items_pa: DataFrame, control: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit memos reverse a sale: both legs are negated (receivables against the sales account)."""
    j = _joined(memos, "credit_memo_id", ["transaction_date", "currency_id", "exchange_rate", "customer_id",
                                          "class_id", "department_id", "created_at", "updated_at"], memo_lines)
    j = j.where(_sales_line_filter())
    j = _with_item(j, items_pa, F.col("sales_item_item_id"), settings)
    j = _with_control(j, control, "AR", "h_currency_id")
    conv = convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency)
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=-F.col("amount"),
        converted_amount=-conv,
        debit_account=F.col("_ar_account_id"),
        # Sales account, item income, item expense.
        credit_account=F.coalesce("sales_item_account_id", "it_income_account_id", "it_expense_account_id"),
        transaction_source=F.lit("credit_memo"),
        customer_id=F.col("h_customer_id"),
        class_id=F.coalesce("sales_item_class_id", "discount_class_id", "h_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def deposit_implied_conversion(amount: Column, total: Column, home_total: Column, currency: Column,
                               home_currency: str | None) -> Column:
    """Deposits carry no rate: convert at home_total / total, or 1 when that is missing or the total is 0."""
    plain = convert_implied(amount, total, home_total)
    if home_currency is None:
        return plain
    return F.when(currency == F.lit(home_currency), amount.cast(CONVERTED)).otherwise(plain)


def deposit_postings(
    deposits: DataFrame, deposit_lines: DataFrame, control: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deposits: debit the bank account, credit the line's account or undeposited funds."""
    j = _joined(deposits, "deposit_id", ["transaction_date", "currency_id", "total_amount", "home_total_amount",
                                         "account_id", "department_id", "created_at", "updated_at"], deposit_lines)
    uf = control.where(F.col("role") == "UF").select(
        F.col("source_relation").alias("_u_company"), F.col("account_id").alias("_uf_account_id")
    )
    j = j.join(F.broadcast(uf), j["source_relation"] == uf["_u_company"], "left").drop("_u_company")
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=deposit_implied_conversion(
            F.col("amount"), F.col("h_total_amount"), F.col("h_home_total_amount"), F.col("h_currency_id"),
            settings.home_currency,
        ),
        debit_account=F.col("h_account_id"),
        credit_account=F.coalesce("deposit_account_id", "_uf_account_id"),
        transaction_source=F.lit("deposit"),
        customer_id=F.col("deposit_customer_id"),
        class_id=F.col("deposit_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def journal_entry_postings(
    entries: DataFrame, entry_lines: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Journal entries: one leg per line, on the line's own side; lines without an amount drop."""
    j = _joined(entries, "journal_entry_id", ["transaction_date", "currency_id", "exchange_rate", "created_at",
                                              "updated_at"], entry_lines).where(F.col("amount").isNotNull())
    legs = j.select(
        F.col("_doc_id").alias("transaction_id"),
        "source_relation",
        "index",
        F.col("h_transaction_date").alias("transaction_date"),
        "customer_id",
        "vendor_id",
        "amount",
        convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency)
        .alias("converted_amount"),
        "account_id",
        "class_id",
        "department_id",
        F.lower("posting_type").alias("transaction_type"),
        F.lit("journal_entry").alias("transaction_source"),
        F.col("h_created_at").alias("created_at"),
        F.col("h_updated_at").alias("updated_at"),
    )
    return conform_postings(legs)


def purchase_postings(
    purchases: DataFrame, purchase_lines: DataFrame, items_pa: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Purchases: expense against the paying account; a credit (refund) swaps the sides."""
    j = _joined(purchases, "purchase_id", ["transaction_date", "currency_id", "exchange_rate", "account_id", "credit",
                                           "customer_id", "vendor_id", "department_id", "created_at", "updated_at"],
                purchase_lines)
    j = _with_item(j, items_pa, F.col("item_expense_item_id"), settings)
    # Expense side: line account, parent item expense, item expense.
    expense = F.coalesce("account_expense_account_id", "it_parent_expense_account_id", "it_expense_account_id")
    refund = F.coalesce(F.col("h_credit"), F.lit(False))
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=F.when(refund, F.col("h_account_id")).otherwise(expense),
        credit_account=F.when(refund, expense).otherwise(F.col("h_account_id")),
        transaction_source=F.lit("purchase"),
        customer_id=F.col("h_customer_id"),
        vendor_id=F.col("h_vendor_id"),
        class_id=F.coalesce("item_expense_class_id", "account_expense_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


RECEIPT_FIELDS = ["transaction_date", "currency_id", "exchange_rate", "deposit_to_account_id", "customer_id",
                  "class_id", "department_id", "created_at", "updated_at"]


def refund_receipt_postings(
    refunds: DataFrame, refund_lines: DataFrame, items_pa: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refund receipts: debit the sales side, credit the account the refund was paid from."""
    j = _joined(refunds, "refund_receipt_id", RECEIPT_FIELDS, refund_lines).where(_sales_line_filter())
    j = _with_item(j, items_pa, F.col("sales_item_item_id"), settings)
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        # Discount account, sales account, parent item income, item income.
        debit_account=F.coalesce("discount_account_id", "sales_item_account_id", "it_parent_income_account_id",
                                 "it_income_account_id"),
        credit_account=F.col("h_deposit_to_account_id"),
        transaction_source=F.lit("refund_receipt"),
        customer_id=F.col("h_customer_id"),
        class_id=F.coalesce("sales_item_class_id", "discount_class_id", "h_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def sales_receipt_postings(
    receipts: DataFrame, receipt_lines: DataFrame, items_pa: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sales receipts: debit the deposit account, credit the sales side; discount lines are negated."""
    j = _joined(receipts, "sales_receipt_id", RECEIPT_FIELDS, receipt_lines).where(_sales_line_filter())
    j = _with_item(j, items_pa, F.col("sales_item_item_id"), settings)
    sign = F.when(F.col("discount_account_id").isNotNull(), F.lit(-1)).otherwise(F.lit(1))
    conv = convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency)
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount") * sign,
        converted_amount=conv * sign,
        debit_account=F.col("h_deposit_to_account_id"),
        # Discount account, sales account, parent item income, item income.
        credit_account=F.coalesce("discount_account_id", "sales_item_account_id", "it_parent_income_account_id",
                                  "it_income_account_id"),
        transaction_source=F.lit("sales_receipt"),
        customer_id=F.col("h_customer_id"),
        class_id=F.coalesce("sales_item_class_id", "discount_class_id", "h_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def transfer_postings(transfers: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Transfers: debit the receiving account, credit the sending account."""
    return emit_legs(
        transfers,
        transaction_id=F.col("transfer_id"),
        index=F.lit(0),
        transaction_date=F.col("transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "exchange_rate", "currency_id", settings.home_currency),
        debit_account=F.col("to_account_id"),
        credit_account=F.col("from_account_id"),
        transaction_source=F.lit("transfer"),
        created_at=F.col("created_at"),
        updated_at=F.col("updated_at"),
    )


def vendor_credit_postings(
    credits: DataFrame, credit_lines: DataFrame, items_pa: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Vendor credits: debit payables, credit the expense side."""
    j = _joined(credits, "vendor_credit_id", ["transaction_date", "currency_id", "exchange_rate", "vendor_id",
                                              "payable_account_id", "department_id", "created_at", "updated_at"],
                credit_lines)
    j = _with_item(j, items_pa, F.col("item_expense_item_id"), settings)
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index"),
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=F.col("h_payable_account_id"),
        # Line account, parent item income, item income, item expense.
        credit_account=F.coalesce("account_expense_account_id", "it_parent_income_account_id",
                                  "it_income_account_id", "it_expense_account_id"),
        transaction_source=F.lit("vendor_credit"),
        customer_id=F.coalesce("account_expense_customer_id", "item_expense_customer_id"),
        vendor_id=F.col("h_vendor_id"),
        class_id=F.coalesce("item_expense_class_id", "account_expense_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


# Tax lines --------------------------------------------------------------------
# Tax lines post at index + 10000 so their legs never share a key with the
# document's ordinary lines, and keep the document's label.

TAX_INDEX_OFFSET = 10000


def _with_tax_account(tax_lines: DataFrame, tax_map: DataFrame) -> DataFrame:
    """Attach ``_tax_account_id`` from ``accounts.tax_accounts`` (keyed by rate, or by company)."""
    if "tax_rate_id" in tax_map.columns:
        look = tax_map.select(F.col("source_relation").alias("_t_company"), F.col("tax_rate_id").alias("_t_rate"),
                              F.col("tax_account_id").alias("_tax_account_id"))
        cond = (tax_lines["source_relation"] == look["_t_company"]) & (tax_lines["tax_rate_id"] == look["_t_rate"])
        return tax_lines.join(F.broadcast(look), cond, "left").drop("_t_company", "_t_rate")
    look = tax_map.select(F.col("source_relation").alias("_t_company"), F.col("tax_account_id").alias("_tax_account_id"))
    return tax_lines.join(F.broadcast(look), tax_lines["source_relation"] == look["_t_company"], "left").drop(
        "_t_company"
    )


def invoice_tax_postings(
    invoices: DataFrame, tax_lines: DataFrame, tax_map: DataFrame, control: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Invoice tax: debit receivables, credit the tax liability account."""
    j = _with_tax_account(_joined(invoices, "invoice_id", INVOICE_HEADER_FIELDS, tax_lines), tax_map)
    j = _with_control(j, control, "AR", "h_currency_id")
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index") + TAX_INDEX_OFFSET,
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=F.col("_ar_account_id"),
        credit_account=F.col("_tax_account_id"),
        transaction_source=F.lit("invoice"),
        customer_id=F.col("h_customer_id"),
        class_id=F.col("h_class_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def journal_entry_tax_postings(
    entries: DataFrame, tax_lines: DataFrame, tax_map: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Journal tax: a single leg on the tax account with no side, no opposite leg and no dimensions."""
    j = _with_tax_account(
        _joined(entries, "journal_entry_id", ["transaction_date", "currency_id", "exchange_rate", "created_at",
                                              "updated_at"], tax_lines),
        tax_map,
    ).where(F.col("amount").isNotNull())
    null = F.lit(None).cast("string")
    return conform_postings(j.select(
        F.col("_doc_id").alias("transaction_id"),
        "source_relation",
        (F.col("index") + TAX_INDEX_OFFSET).alias("index"),
        F.col("h_transaction_date").alias("transaction_date"),
        null.alias("customer_id"),
        null.alias("vendor_id"),
        "amount",
        convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency)
        .alias("converted_amount"),
        F.col("_tax_account_id").alias("account_id"),
        null.alias("class_id"),
        null.alias("department_id"),
        null.alias("transaction_type"),
        F.lit("journal_entry").alias("transaction_source"),
        F.col("h_created_at").alias("created_at"),
        F.col("h_updated_at").alias("updated_at"),
    ))


def purchase_tax_postings(
    purchases: DataFrame, tax_lines: DataFrame, purchase_lines: DataFrame, items_pa: DataFrame,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Purchase tax posts to the expense account of the purchase's first line, once per tax line.

    A purchase without lines has no such account, so its tax does not post.
    """
    first = _with_item(
        purchase_lines.withColumnRenamed("purchase_id", "_doc_id"), items_pa, F.col("item_expense_item_id"), settings
    ).select(
        "source_relation", "_doc_id", "index",
        F.coalesce("account_expense_account_id", "it_parent_expense_account_id", "it_expense_account_id")
        .alias("_expense"),
        F.coalesce("item_expense_class_id", "account_expense_class_id").alias("_class"),
    )
    first = first.groupBy("source_relation", "_doc_id").agg(
        F.min_by(F.struct("_expense", "_class"), F.col("index")).alias("_first")
    )
    j = _joined(purchases, "purchase_id", ["transaction_date", "currency_id", "exchange_rate", "account_id", "credit",
                                           "customer_id", "vendor_id", "department_id", "created_at", "updated_at"],
                tax_lines)
    j = j.join(first, ["source_relation", "_doc_id"])
    expense = F.col("_first._expense")
    refund = F.coalesce(F.col("h_credit"), F.lit(False))
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index") + TAX_INDEX_OFFSET,
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=F.when(refund, F.col("h_account_id")).otherwise(expense),
        credit_account=F.when(refund, expense).otherwise(F.col("h_account_id")),
        transaction_source=F.lit("purchase"),
        customer_id=F.col("h_customer_id"),
        vendor_id=F.col("h_vendor_id"),
        class_id=F.col("_first._class"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def _receipt_tax(header, key, tax_lines, tax_map, settings, label, tax_is_debit):
    j = _with_tax_account(_joined(header, key, RECEIPT_FIELDS, tax_lines), tax_map)
    tax, deposit = F.col("_tax_account_id"), F.col("h_deposit_to_account_id")
    return emit_legs(
        j,
        transaction_id=F.col("_doc_id"),
        index=F.col("index") + TAX_INDEX_OFFSET,
        transaction_date=F.col("h_transaction_date"),
        amount=F.col("amount"),
        converted_amount=convert_with_home("amount", "h_exchange_rate", "h_currency_id", settings.home_currency),
        debit_account=tax if tax_is_debit else deposit,
        credit_account=deposit if tax_is_debit else tax,
        transaction_source=F.lit(label),
        customer_id=F.col("h_customer_id"),
        department_id=F.col("h_department_id"),
        created_at=F.col("h_created_at"),
        updated_at=F.col("h_updated_at"),
    )


def refund_receipt_tax_postings(
    refunds: DataFrame, tax_lines: DataFrame, tax_map: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refund tax: debit the tax account, credit the account the refund was paid from."""
    return _receipt_tax(refunds, "refund_receipt_id", tax_lines, tax_map, settings, "refund_receipt", True)


def sales_receipt_tax_postings(
    receipts: DataFrame, tax_lines: DataFrame, tax_map: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sales receipt tax: debit the deposit account, credit the tax account."""
    return _receipt_tax(receipts, "sales_receipt_id", tax_lines, tax_map, settings, "sales_receipt", False)

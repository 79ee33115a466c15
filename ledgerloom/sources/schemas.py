"""Declared schemas of the raw accounting tables and how each is staged.

A replication connector lands one table per entity.  Each raw table is read
by the column list declared here, never by inference: declared columns that a
file lacks become typed NULLs and undeclared columns are dropped.  Staging
renames ``id`` to the entity key, turns every id into its decimal text,
stores money as ``decimal(19,4)`` and rates as ``decimal(18,8)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions.money import MONEY, QUANTITY, RATE

S, L, D, B, DT, TS = StringType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


COMMON_TAIL = (("_deleted", B), ("_synced", TS))

RAW_SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("id", L), ("source_relation", S), ("name", S), ("fully_qualified_name", S), ("account_number", S),
        ("account_type", S), ("account_sub_type", S), ("classification", S), ("currency_id", S),
        ("parent_account_id", L), ("sub_account", B), ("active", B), ("balance", D),
        ("balance_with_sub_accounts", D), ("description", S), ("created_at", TS), ("updated_at", TS),
        *COMMON_TAIL,
    ),
    "catalog_items": _schema(
        ("id", L), ("source_relation", S), ("name", S), ("fully_qualified_name", S), ("type", S),
        ("parent_item_id", L), ("income_account_id", L), ("expense_account_id", L), ("asset_account_id", L),
        ("unit_price", D), ("purchase_cost", D), ("active", B), ("taxable", B), ("inventory_start_date", DT),
        ("created_at", TS), *COMMON_TAIL,
    ),
    "customer_list": _schema(
        ("id", L), ("source_relation", S), ("display_name", S), ("fully_qualified_name", S), ("company_name", S),
        ("currency_id", S), ("website", S), ("balance", D), ("balance_with_jobs", D), ("active", B),
        ("taxable", B), ("bill_with_parent", B), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "vendor_list": _schema(
        ("id", L), ("source_relation", S), ("display_name", S), ("company_name", S), ("account_number", S),
        ("currency_id", S), ("web_url", S), ("balance", D), ("active", B), ("vendor_1099", B),
        ("billing_address_id", L), ("created_at", TS), *COMMON_TAIL,
    ),
    "invoices": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("due_date", DT),
        ("currency_id", S), ("exchange_rate", D), ("total_amount", D), ("balance", D), ("customer_id", L),
        ("class_id", L), ("department_id", L), ("deposit_to_account_id", L), ("delivery_type", S),
        ("private_note", S), ("billing_address_id", L), ("shipping_address_id", L), ("created_at", TS),
        ("updated_at", TS), *COMMON_TAIL,
    ),
    "invoice_lines": _schema(
        ("invoice_id", L), ("index", L), ("source_relation", S), ("detail_type", S), ("amount", D),
        ("description", S), ("sales_item_item_id", L), ("sales_item_account_id", L), ("sales_item_class_id", L),
        ("sales_item_quantity", D), ("sales_item_unit_price", D), ("discount_account_id", L),
        ("discount_class_id", L), ("account_id", L), ("item_id", L), ("quantity", D),
        ("_synced", TS),
    ),
    "payments": _schema(
        ("id", L), ("source_relation", S), ("transaction_date", DT), ("currency_id", S), ("exchange_rate", D),
        ("total_amount", D), ("unapplied_amount", D), ("customer_id", L), ("deposit_to_account_id", L),
        ("receivable_account_id", L), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "payment_lines": _schema(
        ("payment_id", L), ("index", L), ("source_relation", S), ("invoice_id", L), ("credit_memo_id", L),
        ("journal_entry_id", L), ("amount", D), ("_synced", TS),
    ),
    "bills": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("due_date", DT),
        ("currency_id", S), ("exchange_rate", D), ("total_amount", D), ("balance", D), ("vendor_id", L),
        ("payable_account_id", L), ("department_id", L), ("private_note", S), ("created_at", TS),
        ("updated_at", TS), *COMMON_TAIL,
    ),
    "bill_lines": _schema(
        ("bill_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("account_expense_account_id", L), ("account_expense_class_id", L), ("account_expense_customer_id", L),
        ("account_expense_billable_status", S), ("item_expense_item_id", L), ("item_expense_class_id", L),
        ("item_expense_customer_id", L), ("item_expense_billable_status", S), ("_synced", TS),
    ),
    "bill_payments": _schema(
        ("id", L), ("source_relation", S), ("transaction_date", DT), ("currency_id", S), ("exchange_rate", D),
        ("total_amount", D), ("vendor_id", L), ("pay_type", S), ("check_bank_account_id", L),
        ("credit_card_account_id", L), ("department_id", L), ("created_at", TS), ("updated_at", TS),
        *COMMON_TAIL,
    ),
    "bill_payment_lines": _schema(
        ("bill_payment_id", L), ("index", L), ("source_relation", S), ("bill_id", L), ("vendor_credit_id", L),
        ("amount", D), ("_synced", TS),
    ),
}


# Raw tables of the document kinds that are off by default (see
# LedgerSettings.posting_sources); they are read only when their kind is on.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("account_id", L), ("payment_type", S), ("credit", B),
        ("customer_id", L), ("vendor_id", L), ("department_id", L), ("created_at", TS), ("updated_at", TS),
        *COMMON_TAIL,
    ),
    "purchase_lines": _schema(
        ("purchase_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("account_expense_account_id", L), ("account_expense_class_id", L), ("account_expense_customer_id", L),
        ("account_expense_billable_status", S), ("item_expense_item_id", L), ("item_expense_class_id", L),
        ("item_expense_customer_id", L), ("item_expense_billable_status", S), ("_synced", TS),
    ),
    "credit_memos": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("balance", D), ("class_id", L), ("department_id", L),
        ("customer_id", L), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "credit_memo_lines": _schema(
        ("credit_memo_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("sales_item_account_id", L), ("sales_item_class_id", L), ("sales_item_item_id", L),
        ("sales_item_quantity", D), ("sales_item_unit_price", D), ("discount_account_id", L),
        ("discount_class_id", L), ("_synced", TS),
    ),
    "deposits": _schema(
        ("id", L), ("source_relation", S), ("transaction_date", DT), ("currency_id", S), ("total_amount", D),
        ("home_total_amount", D), ("account_id", L), ("department_id", L), ("created_at", TS), ("updated_at", TS),
        *COMMON_TAIL,
    ),
    "deposit_lines": _schema(
        ("deposit_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("deposit_account_id", L), ("deposit_class_id", L), ("deposit_customer_id", L), ("_synced", TS),
    ),
    "journal_entries": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("adjustment", B), ("private_note", S), ("created_at", TS),
        ("updated_at", TS), *COMMON_TAIL,
    ),
    "journal_entry_lines": _schema(
        ("journal_entry_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("account_id", L), ("customer_id", L), ("vendor_id", L), ("class_id", L), ("department_id", L),
        ("billable_status", S), ("posting_type", S), ("_synced", TS),
    ),
    "refund_receipts": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("balance", D), ("class_id", L), ("deposit_to_account_id", L),
        ("department_id", L), ("customer_id", L), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "refund_receipt_lines": _schema(
        ("refund_receipt_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("discount_account_id", L), ("discount_class_id", L), ("sales_item_account_id", L),
        ("sales_item_class_id", L), ("sales_item_item_id", L), ("sales_item_quantity", D),
        ("sales_item_unit_price", D), ("_synced", TS),
    ),
    "sales_receipts": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("balance", D), ("class_id", L), ("deposit_to_account_id", L),
        ("department_id", L), ("customer_id", L), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "sales_receipt_lines": _schema(
        ("sales_receipt_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("discount_account_id", L), ("discount_class_id", L), ("sales_item_account_id", L),
        ("sales_item_class_id", L), ("sales_item_item_id", L), ("sales_item_quantity", D),
        ("sales_item_unit_price", D), ("_synced", TS),
    ),
    "transfers": _schema(
        ("id", L), ("source_relation", S), ("transaction_date", DT), ("currency_id", S), ("exchange_rate", D),
        ("amount", D), ("from_account_id", L), ("to_account_id", L), ("created_at", TS), ("updated_at", TS),
        *COMMON_TAIL,
    ),
    "vendor_credits": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("balance", D), ("payable_account_id", L), ("vendor_id", L),
        ("department_id", L), ("private_note", S), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "vendor_credit_lines": _schema(
        ("vendor_credit_id", L), ("index", L), ("source_relation", S), ("amount", D), ("description", S),
        ("account_expense_account_id", L), ("account_expense_class_id", L), ("account_expense_customer_id", L),
        ("account_expense_billable_status", S), ("item_expense_item_id", L), ("item_expense_class_id", L),
        ("item_expense_customer_id", L), ("item_expense_billable_status", S), ("_synced", TS),
    ),
    "invoice_tax_lines": _schema(
        ("invoice_id", L), ("index", L), ("source_relation", S), ("tax_rate_id", L), ("amount", D),
        ("net_amount_taxable", D), ("tax_percent", D), ("percent_based", B), *COMMON_TAIL,
    ),
    "journal_entry_tax_lines": _schema(
        ("journal_entry_id", L), ("index", L), ("source_relation", S), ("tax_rate_id", L), ("amount", D),
        ("net_amount_taxable", D), ("tax_percent", D), ("percent_based", B), ("_synced", TS),
    ),
    "purchase_tax_lines": _schema(
        ("purchase_id", L), ("index", L), ("source_relation", S), ("tax_rate_id", L), ("amount", D),
        ("net_amount_taxable", D), ("tax_percent", D), ("percent_based", B), *COMMON_TAIL,
    ),
    "refund_receipt_tax_lines": _schema(
        ("refund_receipt_id", L), ("index", L), ("source_relation", S), ("tax_rate_id", L), ("amount", D),
        ("net_amount_taxable", D), ("tax_percent", D), ("percent_based", B), ("_synced", TS),
    ),
    "sales_receipt_tax_lines": _schema(
        ("sales_receipt_id", L), ("index", L), ("source_relation", S), ("tax_rate_id", L), ("amount", D),
        ("net_amount_taxable", D), ("tax_percent", D), ("percent_based", B), *COMMON_TAIL,
    ),
    "tax_rates": _schema(
        ("id", L), ("source_relation", S), ("name", S), ("description", S), ("tax_agency_id", L),
        ("rate_value", D), ("active", B), ("created_at", TS), *COMMON_TAIL,
    ),
    "tax_agencies": _schema(
        ("id", L), ("source_relation", S), ("display_name", S), ("tax_registration_number", S),
        ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "bundle_items": _schema(
        ("bundle_id", L), ("item_id", L), ("source_relation", S), ("item_quantity", D), *COMMON_TAIL,
    ),
    "invoice_line_bundles": _schema(
        ("invoice_id", L), ("index", L), ("source_relation", S), ("invoice_line_index", L), ("class_id", L),
        ("description", S), ("sales_item_item_id", L), ("item_id", L), ("account_id", L), ("amount", D),
        ("quantity", D), ("unit_price", D), ("_synced", TS),
    ),
    "estimates": _schema(
        ("id", L), ("source_relation", S), ("doc_number", S), ("transaction_date", DT), ("due_date", DT), ("currency_id", S),
        ("exchange_rate", D), ("total_amount", D), ("transaction_status", S), ("customer_id", L), ("class_id", L),
        ("department_id", L), ("created_at", TS), *COMMON_TAIL,
    ),
    "invoice_linked_txns": _schema(
        ("invoice_id", L), ("index", L), ("source_relation", S), ("payment_id", L), ("estimate_id", L),
        ("_synced", TS),
    ),
    "addresses": _schema(
        ("id", L), ("source_relation", S), ("city", S), ("country", S), ("line_1", S), ("line_2", S),
        ("postal_code", S), ("_synced", TS),
    ),
    "departments": _schema(
        ("id", L), ("source_relation", S), ("name", S), ("fully_qualified_name", S), ("parent_department_id", L),
        ("active", B), ("sub_department", B), ("created_at", TS), ("updated_at", TS), *COMMON_TAIL,
    ),
    "credit_card_payments": _schema(
        ("id", L), ("source_relation", S), ("transaction_date", DT), ("currency_id", S), ("exchange_rate", D),
        ("amount", D), ("bank_account_id", L), ("credit_card_account_id", L), ("created_at", TS),
        ("updated_at", TS), *COMMON_TAIL,
    ),
}


@dataclass(frozen=True)
class EntitySpec:
    """How one raw table is staged."""

    raw: str
    key: str | None  # staged name of ``id``; None for line tables
    soft_delete: bool  # drop rows whose _deleted is true
    key_columns: tuple[str, ...]  # entity key checked for NULLs


ENTITIES: dict[str, EntitySpec] = {
    "accounts": EntitySpec("accounts", "account_id", True, ("account_id",)),
    "catalog_items": EntitySpec("catalog_items", "item_id", True, ("item_id",)),
    "customer_list": EntitySpec("customer_list", "customer_id", True, ("customer_id",)),
    "vendor_list": EntitySpec("vendor_list", "vendor_id", True, ("vendor_id",)),
    "invoices": EntitySpec("invoices", "invoice_id", True, ("invoice_id",)),
    "invoice_lines": EntitySpec("invoice_lines", None, False, ("invoice_id", "index")),
    "payments": EntitySpec("payments", "payment_id", True, ("payment_id",)),
    "payment_lines": EntitySpec("payment_lines", None, False, ("payment_id", "index")),
    "bills": EntitySpec("bills", "bill_id", True, ("bill_id",)),
    "bill_lines": EntitySpec("bill_lines", None, False, ("bill_id", "index")),
    "bill_payments": EntitySpec("bill_payments", "bill_payment_id", True, ("bill_payment_id",)),
    "bill_payment_lines": EntitySpec("bill_payment_lines", None, False, ("bill_payment_id", "index")),
}

# The landed tables every build reads; optional ones are added to the
# schema registry below so that staging treats them alike.
RAW_TABLES = tuple(RAW_SCHEMAS)
OPTIONAL_TABLES = tuple(OPTIONAL_SCHEMAS)
RAW_SCHEMAS.update(OPTIONAL_SCHEMAS)
ENTITIES.update({
    "purchases": EntitySpec("purchases", "purchase_id", True, ("purchase_id",)),
    "purchase_lines": EntitySpec("purchase_lines", None, False, ("purchase_id", "index")),
    "credit_memos": EntitySpec("credit_memos", "credit_memo_id", True, ("credit_memo_id",)),
    "credit_memo_lines": EntitySpec("credit_memo_lines", None, False, ("credit_memo_id", "index")),
    "deposits": EntitySpec("deposits", "deposit_id", True, ("deposit_id",)),
    "deposit_lines": EntitySpec("deposit_lines", None, False, ("deposit_id", "index")),
    "journal_entries": EntitySpec("journal_entries", "journal_entry_id", True, ("journal_entry_id",)),
    "journal_entry_lines": EntitySpec("journal_entry_lines", None, False, ("journal_entry_id", "index")),
    "refund_receipts": EntitySpec("refund_receipts", "refund_receipt_id", True, ("refund_receipt_id",)),
    "refund_receipt_lines": EntitySpec("refund_receipt_lines", None, False, ("refund_receipt_id", "index")),
    "sales_receipts": EntitySpec("sales_receipts", "sales_receipt_id", True, ("sales_receipt_id",)),
    "sales_receipt_lines": EntitySpec("sales_receipt_lines", None, False, ("sales_receipt_id", "index")),
    "transfers": EntitySpec("transfers", "transfer_id", True, ("transfer_id",)),
    "vendor_credits": EntitySpec("vendor_credits", "vendor_credit_id", True, ("vendor_credit_id",)),
    "vendor_credit_lines": EntitySpec("vendor_credit_lines", None, False, ("vendor_credit_id", "index")),
    "invoice_tax_lines": EntitySpec("invoice_tax_lines", None, True, ("invoice_id", "index")),
    "journal_entry_tax_lines": EntitySpec("journal_entry_tax_lines", None, False, ("journal_entry_id", "index")),
    "purchase_tax_lines": EntitySpec("purchase_tax_lines", None, True, ("purchase_id", "index")),
    "refund_receipt_tax_lines": EntitySpec("refund_receipt_tax_lines", None, False, ("refund_receipt_id", "index")),
    "sales_receipt_tax_lines": EntitySpec("sales_receipt_tax_lines", None, True, ("sales_receipt_id", "index")),
    "tax_rates": EntitySpec("tax_rates", "tax_rate_id", True, ("tax_rate_id",)),
    "tax_agencies": EntitySpec("tax_agencies", "tax_agency_id", True, ("tax_agency_id",)),
    "bundle_items": EntitySpec("bundle_items", None, True, ("bundle_id", "item_id")),
    "invoice_line_bundles": EntitySpec("invoice_line_bundles", None, False, ("invoice_id", "index")),
    "estimates": EntitySpec("estimates", "estimate_id", True, ("estimate_id",)),
    "invoice_linked_txns": EntitySpec("invoice_linked_txns", None, False, ("invoice_id", "index")),
    "addresses": EntitySpec("addresses", "address_id", False, ("address_id",)),
    "departments": EntitySpec("departments", "department_id", True, ("department_id",)),
    "credit_card_payments": EntitySpec("credit_card_payments", "credit_card_payment_id", False,
                                       ("credit_card_payment_id",)),
})

# Columns holding exchange rates; every other double column is money or quantity.
RATE_COLUMNS = frozenset({"exchange_rate"})
QUANTITY_COLUMNS = frozenset({"quantity", "sales_item_quantity"})


def staged_type(name: str, declared: DataType) -> DataType:
    """Type a declared column takes once staged."""
    if name == "id" or name.endswith("_id"):
        return StringType()
    if isinstance(declared, DoubleType):
        if name in RATE_COLUMNS:
            return RATE
        if name in QUANTITY_COLUMNS:
            return QUANTITY
        return MONEY
    return declared


# Document kinds without a table of their own are landed together: table ->
# (landed table, column that tells the kind, kind, what its ``document_id`` is called here).
SHARED_TABLES: dict[str, tuple[str, str, str, str | None]] = {
    "purchases": ("other_documents", "document_type", "purchase", None),
    "credit_memos": ("other_documents", "document_type", "credit_memo", None),
    "deposits": ("other_documents", "document_type", "deposit", None),
    "journal_entries": ("other_documents", "document_type", "journal_entry", None),
    "refund_receipts": ("other_documents", "document_type", "refund_receipt", None),
    "sales_receipts": ("other_documents", "document_type", "sales_receipt", None),
    "transfers": ("other_documents", "document_type", "transfer", None),
    "vendor_credits": ("other_documents", "document_type", "vendor_credit", None),
    "estimates": ("other_documents", "document_type", "estimate", None),
    "purchase_lines": ("other_document_lines", "line_type", "purchase", "purchase_id"),
    "credit_memo_lines": ("other_document_lines", "line_type", "credit_memo", "credit_memo_id"),
    "deposit_lines": ("other_document_lines", "line_type", "deposit", "deposit_id"),
    "journal_entry_lines": ("other_document_lines", "line_type", "journal_entry", "journal_entry_id"),
    "refund_receipt_lines": ("other_document_lines", "line_type", "refund_receipt", "refund_receipt_id"),
    "sales_receipt_lines": ("other_document_lines", "line_type", "sales_receipt", "sales_receipt_id"),
    "vendor_credit_lines": ("other_document_lines", "line_type", "vendor_credit", "vendor_credit_id"),
    "invoice_tax_lines": ("other_document_lines", "line_type", "invoice_tax", "invoice_id"),
    "invoice_line_bundles": ("other_document_lines", "line_type", "invoice_bundle", "invoice_id"),
    "invoice_linked_txns": ("other_document_lines", "line_type", "invoice_estimate", "invoice_id"),
    "departments": ("list_entries", "list_type", "department", None),
    "tax_rates": ("list_entries", "list_type", "tax_rate", None),
    "tax_agencies": ("list_entries", "list_type", "tax_agency", None),
    "bundle_items": ("list_entries", "list_type", "bundle_item", None),
}

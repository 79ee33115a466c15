"""Named jobs: each reads the raw tables under a folder and returns one report.

Every function takes ``(spark, source_dir)`` where ``source_dir`` holds one
``<table>.parquet`` per raw table.  The seven published reports are written as
tables and returned read back; all others are lazy.  Optional keyword
parameters (report dates, target folder) follow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom.config import ALL_KINDS, DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.operators import checks
from ledgerloom.plans.build import LedgerBuild
from ledgerloom.sources.staging import load_raw, load_sources, stage_all, staging_summary


def _build(spark: SparkSession, source_dir: str, settings: LedgerSettings = DEFAULT_SETTINGS) -> LedgerBuild:
    return LedgerBuild(load_sources(spark, source_dir), settings)


# Dimensions -------------------------------------------------------------------

def account_classifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart of accounts with class, statement, normal side, sign and parent account."""
    return _build(spark, source_dir).account_classifications


def item_parent_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with their own accounts and their parent item's income and expense accounts."""
    return _build(spark, source_dir).item_parent_accounts


def control_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receivable, payable and undeposited-funds accounts with their candidate counts."""
    return _build(spark, source_dir).control_accounts


def document_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document totals of live invoices, payments, bills and bill payments in the home currency."""
    return _build(spark, source_dir).document_conversion


# Postings and ledger -------------------------------------------------------------

def invoice_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every posting line of every live invoice."""
    return _build(spark, source_dir).invoice_postings


def payment_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One debit and one credit leg per live customer payment."""
    return _build(spark, source_dir).payment_postings


def bill_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every line of every live bill."""
    return _build(spark, source_dir).bill_postings


def bill_payment_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One debit and one credit leg per live bill payment."""
    return _build(spark, source_dir).bill_payment_postings


def purchase_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every line of every live purchase, expense against the paying account."""
    return _build(spark, source_dir).purchase_postings


def journal_entry_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One leg per journal entry line, on its own side."""
    return _build(spark, source_dir).journal_entry_postings


def deposit_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every deposit line, from undeposited funds or a named account to the bank."""
    return _build(spark, source_dir).deposit_postings


def credit_memo_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversed sales legs of every credit memo line, income against receivables."""
    return _build(spark, source_dir).credit_memo_postings


def sales_receipt_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every sales receipt line, income against the deposit account."""
    return _build(spark, source_dir).sales_receipt_postings


def refund_receipt_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every refund receipt line, income against the account that pays the refund."""
    return _build(spark, source_dir).refund_receipt_postings


def vendor_credit_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every vendor credit line, payables against the credited expense."""
    return _build(spark, source_dir).vendor_credit_postings


def transfer_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One debit and one credit leg per live transfer between two balance-sheet accounts."""
    return _build(spark, source_dir).transfer_postings


def credit_card_payment_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One debit and one credit leg per card payment, from its latest version only."""
    return _build(spark, source_dir).credit_card_payment_postings


def invoice_tax_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit legs of every invoice tax line, receivables against the tax agency's liability account."""
    return _build(spark, source_dir, LedgerSettings(use_tax_agencies=True)).tax_postings_of("invoice")


def bundled_invoice_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice legs with every line that sells a bundle expanded into its components."""
    return _build(spark, source_dir, LedgerSettings(expand_invoice_bundles=True)).invoice_postings.drop("_parent_index")


def all_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All posting legs of the enabled document kinds."""
    return _build(spark, source_dir).all_postings


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month of the ledger's span for every account series."""
    return _build(spark, source_dir).month_spine


def ledger_period_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled monthly balances of the account series, before retained earnings."""
    return _build(spark, source_dir).ledger_period_balances


def retained_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retained-earnings row per company carrying cumulative net income."""
    return _build(spark, source_dir).retained_earnings


# Statements ---------------------------------------------------------------------


def balance_sheet_totals(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Asset, liability and equity totals as of a date (today by default), over all companies."""
    return _build(spark, source_dir).balance_sheet_totals(as_of)


def income_statement_totals(
    spark: SparkSession, source_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Revenue and expense totals per company for a range of months (all months by default)."""
    return _build(spark, source_dir).income_statement_totals(start, end)


# Every document kind, with bundles and invoice taxes.
WHOLE_BUSINESS = LedgerSettings(
    posting_sources=ALL_KINDS, tax_posting_sources=("invoice",), use_tax_agencies=True, expand_invoice_bundles=True
)


def trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit totals of every account over all document kinds, bundles and invoice taxes included."""
    return _build(spark, source_dir, WHOLE_BUSINESS).trial_balance


# Lines ---------------------------------------------------------------------------

def bill_expense_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per line of every live bill with expense account and amounts."""
    return _build(spark, source_dir).bill_expense_lines


def invoice_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per line of every live invoice with item, quantity, account and amounts."""
    return _build(spark, source_dir).invoice_sales_lines


def expense_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill lines on Expense-class accounts with account, customer and vendor details."""
    return _build(spark, source_dir).expense_lines


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines on Income accounts with account and customer details."""
    return _build(spark, source_dir).sales_lines


def department_expenses_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly expenses and sales per department, over the lines of every document kind."""
    return _build(spark, source_dir, LedgerSettings(posting_sources=ALL_KINDS)).department_expenses_sales


def customer_job_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, expenses and margin of every customer with its jobs, over the lines of every document kind."""
    return _build(spark, source_dir, LedgerSettings(posting_sources=ALL_KINDS)).customer_job_margins


# Payables and receivables -------------------------------------------------------

def bill_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per live bill with what has been paid on it."""
    return _build(spark, source_dir).bill_settlement


def invoice_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per live invoice with what has been paid on it."""
    return _build(spark, source_dir).invoice_settlement


def payables_receivables_aging(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = "2026-12-31"
) -> DataFrame:
    """What each customer owes and each vendor is owed, by how long it is overdue."""
    return _build(spark, source_dir).payables_receivables_aging(as_of)


def customer_payment_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast and how punctually each customer pays."""
    return _build(spark, source_dir).customer_payment_patterns


def estimate_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every estimate with what its invoices billed and received."""
    return _build(spark, source_dir).estimate_billing


# Checks --------------------------------------------------------------------------

def unbalanced_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose posted debits and credits differ by a cent or more."""
    return checks.unbalanced_documents(_build(spark, source_dir).all_postings)


def accounting_equation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-months where assets differ from liabilities plus equity."""
    return checks.accounting_equation_check(_build(spark, source_dir).balance_sheet)


def key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing entity keys in staged tables and missing or repeated report keys."""
    b = _build(spark, source_dir)
    return checks.key_checks(b.sources.all_tables(), b.ledger_entries, b.cash_flow_statement)


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger amounts that disagree with amounts re-derived from the postings."""
    b = _build(spark, source_dir)
    return checks.ledger_reconciliation(b.all_postings, b.ledger_entries, b.account_classifications)


def statement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals that disagree between period balances and statements."""
    b = _build(spark, source_dir)
    return checks.statement_reconciliation(
        b.ledger_period_balances, b.retained_earnings, b.profit_and_loss, b.balance_sheet, b.cash_flow_statement
    )


def line_key_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line keys present in only one of the separate and the combined line reports."""
    b = _build(spark, source_dir)
    return checks.line_key_reconciliation(b.expense_lines, b.sales_lines, b.expenses_sales_enhanced)


def source_freshness(spark: SparkSession, source_dir: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Age of the newest synced row of each raw table, with pass, warn or error."""
    return checks.source_freshness(load_raw(spark, source_dir), now)

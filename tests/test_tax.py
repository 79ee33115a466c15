"""Tax accounts and tax postings on hand-written rows (values made up for the test)."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from rows import account, build

from ledgerloom.config import LedgerSettings

D = Decimal
DAY = dt.date(2025, 7, 1)
TAXED = LedgerSettings(
    posting_sources=("invoice", "purchase", "journal_entry", "refund_receipt", "sales_receipt"),
    tax_posting_sources=("invoice", "purchase", "journal_entry", "refund_receipt", "sales_receipt"),
)


def chart(sales_tax=True):
    rows = [
        account(10, "Accounts Receivable"), account(55, "Income"), account(60, "Expense"), account(61, "Expense"),
        account(70, "Bank"),
        account(91, "Other Current Liability", classification="Liability", name="State Payable"),
        account(92, "Other Current Liability", classification="Liability", name="Global Tax Payable"),
    ]
    if sales_tax:
        rows += [account(94, "Other Current Liability", classification="Liability", name="Sales Tax Payable"),
                 account(93, "Other Current Liability", classification="Liability", name="Sales Tax Payable")]
    return rows


def head(id, **kw):
    row = {"id": id, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD"}
    row.update(kw)
    return row


def tax_line(key, id, index, amount, rate=None):
    return {key: id, "index": index, "source_relation": "c1", "amount": amount, "tax_rate_id": rate}


def legs(df):
    return sorted(((r.transaction_id, r["index"], r.transaction_type, r.account_id, r.amount, r.transaction_source)
                   for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


TABLES = {
    "invoices": [head(1, total_amount=10.0, customer_id=5)],
    "invoice_tax_lines": [tax_line("invoice_id", 1, 0, 0.8, rate=1), tax_line("invoice_id", 1, 1, 0.2, rate=2),
                          tax_line("invoice_id", 1, 2, 0.1, rate=9)],
    "tax_rates": [{"id": 1, "source_relation": "c1", "name": "state", "tax_agency_id": 1},
                  {"id": 2, "source_relation": "c1", "name": "city", "tax_agency_id": 2}],
    "tax_agencies": [{"id": 1, "source_relation": "c1", "display_name": "State"},
                     {"id": 2, "source_relation": "c1", "display_name": "City"}],
}


def test_tax_accounts_by_company(spark):
    b = build(spark, {"accounts": chart(), **TABLES}, TAXED)
    assert legs(b.tax_postings_of("invoice")) == [
        ("1", 10000, "credit", "93", D("0.8000"), "invoice"), ("1", 10000, "debit", "10", D("0.8000"), "invoice"),
        ("1", 10001, "credit", "93", D("0.2000"), "invoice"), ("1", 10001, "debit", "10", D("0.2000"), "invoice"),
        ("1", 10002, "credit", "93", D("0.1000"), "invoice"), ("1", 10002, "debit", "10", D("0.1000"), "invoice"),
    ]
    no_sales_tax = build(spark, {"accounts": chart(sales_tax=False), **TABLES}, TAXED)
    assert {r.account_id for r in no_sales_tax.tax_postings_of("invoice").where("transaction_type = 'credit'")
            .collect()} == {"92"}


def test_tax_accounts_by_agency(spark):
    b = build(spark, {"accounts": chart(), **TABLES}, replace(TAXED, use_tax_agencies=True))
    credit = {r["index"]: r.account_id for r in b.tax_postings_of("invoice").where("transaction_type = 'credit'")
              .collect()}
    # the agency's own liability account, else the sales-tax account; an unknown rate has none
    assert credit == {10000: "91", 10001: "93", 10002: None}


def test_other_tax_rules(spark):
    b = build(spark, {
        "accounts": chart(),
        "purchases": [head(1, account_id=70, total_amount=12.0)],
        "purchase_lines": [
            {"purchase_id": 1, "index": 1, "source_relation": "c1", "amount": 5.0, "account_expense_account_id": 61},
            {"purchase_id": 1, "index": 0, "source_relation": "c1", "amount": 6.0, "account_expense_account_id": 60},
        ],
        "purchase_tax_lines": [tax_line("purchase_id", 1, 0, 1.0)],
        "journal_entries": [head(1, total_amount=1.0)],
        "journal_entry_tax_lines": [tax_line("journal_entry_id", 1, 0, 0.5),
                                    tax_line("journal_entry_id", 1, 1, None)],
        "sales_receipts": [head(1, deposit_to_account_id=70, total_amount=3.0)],
        "sales_receipt_tax_lines": [tax_line("sales_receipt_id", 1, 0, 0.3)],
        "refund_receipts": [head(1, deposit_to_account_id=70, total_amount=3.0)],
        "refund_receipt_tax_lines": [tax_line("refund_receipt_id", 1, 0, 0.3)],
    }, TAXED)
    # posted once, against the lowest-index line's expense account
    assert legs(b.tax_postings_of("purchase")) == [
        ("1", 10000, "credit", "70", D("1.0000"), "purchase"), ("1", 10000, "debit", "60", D("1.0000"), "purchase"),
    ]
    assert legs(b.tax_postings_of("journal_entry")) == [("1", 10000, None, "93", D("0.5000"), "journal_entry")]
    assert legs(b.tax_postings_of("sales_receipt")) == [
        ("1", 10000, "credit", "93", D("0.3000"), "sales_receipt"),
        ("1", 10000, "debit", "70", D("0.3000"), "sales_receipt"),
    ]
    assert legs(b.tax_postings_of("refund_receipt")) == [
        ("1", 10000, "credit", "70", D("0.3000"), "refund_receipt"),
        ("1", 10000, "debit", "93", D("0.3000"), "refund_receipt"),
    ]
    assert b.general_ledger.count() > 0

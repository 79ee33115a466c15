"""Posting rules and line views of the document kinds that are off by default (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from rows import account, build

from ledgerloom.config import LedgerSettings
from ledgerloom.operators.checks import unbalanced_documents

D = Decimal
DAY = dt.date(2025, 5, 2)
ALL_KINDS = LedgerSettings(posting_sources=(
    "invoice", "payment", "bill", "bill_payment", "purchase", "credit_memo", "deposit", "journal_entry",
    "refund_receipt", "sales_receipt", "transfer", "vendor_credit", "credit_card_payment",
))


def chart():
    return [
        account(10, "Accounts Receivable"), account(11, "Accounts Payable"), account(55, "Income"),
        account(44, "Income"), account(60, "Expense"), account(61, "Expense"), account(70, "Bank"),
        account(71, "Credit Card"), account(80, "Other Current Asset", sub_type="UndepositedFunds"),
    ]


ITEMS = [
    {"id": 1, "source_relation": "c1", "name": "parent", "type": "Category", "expense_account_id": 61,
     "income_account_id": 44},
    {"id": 2, "source_relation": "c1", "name": "child", "type": "Service", "parent_item_id": 1,
     "income_account_id": 55, "expense_account_id": 60},
]


def head(id, **kw):
    row = {"id": id, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD"}
    row.update(kw)
    return row


def legs(df):
    return sorted(((r.transaction_id, r["index"], r.transaction_type, r.account_id, r.amount) for r in df.collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_purchases_swap_sides_for_credits(spark):
    b = build(spark, {
        "accounts": chart(), "catalog_items": ITEMS,
        "purchases": [head(1, account_id=70, total_amount=5.0), head(2, account_id=71, credit=True, total_amount=3.0)],
        "purchase_lines": [
            {"purchase_id": 1, "index": 0, "source_relation": "c1", "amount": 5.0, "item_expense_item_id": 2},
            {"purchase_id": 2, "index": 0, "source_relation": "c1", "amount": 3.0, "account_expense_account_id": 60},
        ],
    }, ALL_KINDS)
    assert legs(b.purchase_postings) == [
        ("1", 0, "credit", "70", D("5.0000")), ("1", 0, "debit", "61", D("5.0000")),
        ("2", 0, "credit", "60", D("3.0000")), ("2", 0, "debit", "71", D("3.0000")),
    ]
    lines = {r.transaction_id: (r.amount, r.total_amount, r.account_id) for r in b._line_view("purchase").collect()}
    assert lines["2"] == (D("-3.0000"), D("-3.0000"), "60")


def test_credit_memo_negates_both_legs_and_filters_lines(spark):
    b = build(spark, {
        "accounts": chart(), "catalog_items": ITEMS,
        "credit_memos": [head(1, total_amount=4.0, customer_id=3)],
        "credit_memo_lines": [
            {"credit_memo_id": 1, "index": 0, "source_relation": "c1", "amount": 4.0, "sales_item_item_id": 2},
            {"credit_memo_id": 1, "index": 1, "source_relation": "c1", "amount": 9.0},
        ],
    }, ALL_KINDS)
    assert legs(b.credit_memo_postings) == [("1", 0, "credit", "55", D("-4.0000")), ("1", 0, "debit", "10", D("-4.0000"))]


def test_deposit_converts_at_implied_rate_and_falls_back_to_undeposited_funds(spark):
    b = build(spark, {
        "accounts": chart(),
        "deposits": [head(1, currency_id="EUR", total_amount=80.0, home_total_amount=100.0, account_id=70),
                     head(2, total_amount=0.0, home_total_amount=0.0, account_id=70)],
        "deposit_lines": [
            {"deposit_id": 1, "index": 0, "source_relation": "c1", "amount": 8.0, "deposit_account_id": 55},
            {"deposit_id": 2, "index": 0, "source_relation": "c1", "amount": 2.0},
        ],
    }, ALL_KINDS)
    got = {(r.transaction_id, r.transaction_type): (r.account_id, r.converted_amount)
           for r in b.deposit_postings.collect()}
    assert got[("1", "debit")] == ("70", D("10.00000000"))
    assert got[("1", "credit")] == ("55", D("10.00000000"))
    assert got[("2", "credit")] == ("80", D("2.00000000"))


def test_implied_rate_keeps_eight_places(spark):
    b = build(spark, {
        "accounts": chart(),
        "deposits": [head(1, currency_id="EUR", total_amount=300.0, home_total_amount=100.01, account_id=70)],
        "deposit_lines": [{"deposit_id": 1, "index": 0, "source_relation": "c1", "amount": 100.0, "deposit_account_id": 55}],
    }, ALL_KINDS)
    assert {r.converted_amount for r in b.deposit_postings.collect()} == {D("33.33666667")}
    assert [r.converted_amount for r in b._line_view("deposit").collect()] == [D("33.33666667")]


def test_journal_entries_post_one_leg_per_line(spark):
    b = build(spark, {
        "accounts": chart(),
        "journal_entries": [head(1, total_amount=7.0)],
        "journal_entry_lines": [
            {"journal_entry_id": 1, "index": 0, "source_relation": "c1", "amount": 7.0, "account_id": 60,
             "posting_type": "Debit"},
            {"journal_entry_id": 1, "index": 1, "source_relation": "c1", "amount": 7.0, "account_id": 70,
             "posting_type": "Credit"},
            {"journal_entry_id": 1, "index": 2, "source_relation": "c1", "account_id": 70, "posting_type": "Credit"},
        ],
    }, ALL_KINDS)
    assert legs(b.journal_entry_postings) == [("1", 0, "debit", "60", D("7.0000")), ("1", 1, "credit", "70", D("7.0000"))]
    signs = {r.transaction_line_id: r.amount for r in b._line_view("journal_entry").collect()}
    assert signs == {0: D("7.0000"), 1: D("-7.0000"), 2: None}


def test_receipts_transfers_vendor_credits_and_card_payments(spark):
    b = build(spark, {
        "accounts": chart(), "catalog_items": ITEMS,
        "sales_receipts": [head(1, deposit_to_account_id=80, total_amount=9.0)],
        "sales_receipt_lines": [
            {"sales_receipt_id": 1, "index": 0, "source_relation": "c1", "amount": 10.0, "sales_item_account_id": 55,
             "sales_item_item_id": 2},
            {"sales_receipt_id": 1, "index": 1, "source_relation": "c1", "amount": 1.0, "discount_account_id": 44},
        ],
        "refund_receipts": [head(1, deposit_to_account_id=70, total_amount=2.0)],
        "refund_receipt_lines": [
            {"refund_receipt_id": 1, "index": 0, "source_relation": "c1", "amount": 2.0, "sales_item_item_id": 2},
        ],
        "transfers": [head(1, amount=6.0, from_account_id=70, to_account_id=80)],
        "vendor_credits": [head(1, payable_account_id=11, vendor_id=4, total_amount=3.0)],
        "vendor_credit_lines": [
            {"vendor_credit_id": 1, "index": 0, "source_relation": "c1", "amount": 3.0, "item_expense_item_id": 2},
        ],
        "credit_card_payments": [
            head(1, amount=5.0, bank_account_id=70, credit_card_account_id=71,
                 updated_at=dt.datetime(2025, 5, 2, 9)),
            head(1, amount=6.0, bank_account_id=70, credit_card_account_id=71,
                 updated_at=dt.datetime(2025, 5, 3, 9)),
            head(2, amount=9.0, bank_account_id=70, credit_card_account_id=71, _deleted=True,
                 updated_at=dt.datetime(2025, 5, 3, 9)),
        ],
    }, ALL_KINDS)
    assert legs(b.sales_receipt_postings) == [
        ("1", 0, "credit", "55", D("10.0000")), ("1", 0, "debit", "80", D("10.0000")),
        ("1", 1, "credit", "44", D("-1.0000")), ("1", 1, "debit", "80", D("-1.0000")),
    ]
    assert legs(b.refund_receipt_postings) == [("1", 0, "credit", "70", D("2.0000")), ("1", 0, "debit", "44", D("2.0000"))]
    assert legs(b.transfer_postings) == [("1", 0, "credit", "70", D("6.0000")), ("1", 0, "debit", "80", D("6.0000"))]
    assert legs(b.vendor_credit_postings) == [("1", 0, "credit", "44", D("3.0000")), ("1", 0, "debit", "11", D("3.0000"))]
    assert legs(b.credit_card_payment_postings) == [("1", 0, "credit", "70", D("6.0000")),
                                                    ("1", 0, "debit", "71", D("6.0000"))]
    assert unbalanced_documents(b.all_postings).count() == 0
    kinds = {r.transaction_type for r in b.expenses_sales_enhanced.collect()}
    assert {"sales_receipt", "refund_receipt"} <= kinds


def test_bundle_lines_expand_into_components(spark):
    from dataclasses import replace

    items = [
        {"id": 1, "source_relation": "c1", "name": "kit parent", "type": "Category", "income_account_id": 57},
        {"id": 2, "source_relation": "c1", "name": "kit part", "type": "Inventory", "parent_item_id": 1,
         "income_account_id": 56},
    ]
    accounts = chart() + [account(56, "Income", sub_type="SalesOfProductIncome"), account(57, "Income")]
    b = build(spark, {
        "accounts": accounts, "catalog_items": items,
        "bundle_items": [{"bundle_id": 7, "item_id": 2, "source_relation": "c1"}],
        "invoices": [head(1, total_amount=120.0, customer_id=3), head(2, total_amount=0.0, customer_id=3)],
        "invoice_lines": [
            {"invoice_id": 1, "index": 0, "source_relation": "c1", "amount": 100.0, "sales_item_item_id": 7},
            {"invoice_id": 1, "index": 1, "source_relation": "c1", "amount": 20.0, "account_id": 44},
            {"invoice_id": 2, "index": 0, "source_relation": "c1", "amount": 30.0, "item_id": 7},
        ],
        "invoice_line_bundles": [
            {"invoice_id": 1, "index": 5, "source_relation": "c1", "invoice_line_index": 0, "amount": 60.0,
             "account_id": 55, "class_id": 3},
            {"invoice_id": 1, "index": 6, "source_relation": "c1", "invoice_line_index": 0, "amount": 20.0},
            # a component whose index equals the plain line's index 1
            {"invoice_id": 1, "index": 1, "source_relation": "c1", "invoice_line_index": 0, "amount": 20.0,
             "account_id": 44},
        ],
    }, replace(ALL_KINDS, expand_invoice_bundles=True))
    assert legs(b.invoice_postings) == [
        ("1", 1, "credit", "44", D("20.0000")), ("1", 1, "credit", "44", D("20.0000")),
        ("1", 1, "debit", "10", D("20.0000")), ("1", 1, "debit", "10", D("20.0000")),
        ("1", 5, "credit", "55", D("60.0000")), ("1", 5, "debit", "10", D("60.0000")),
        ("1", 6, "credit", "57", D("20.0000")), ("1", 6, "debit", "10", D("20.0000")),
        ("2", 0, "credit", "57", D("0.0000")), ("2", 0, "debit", "10", D("0.0000")),
    ]
    gl = b.general_ledger
    assert gl.select("unique_id").distinct().count() == gl.count() == 10

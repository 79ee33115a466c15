"""Posting rules on hand-written documents (every value made up for the test)."""

import datetime as dt
from decimal import Decimal

from rows import account, build

D = Decimal
DAY = dt.date(2025, 3, 14)


def legs(df):
    rows = [
        (r.transaction_id, r["index"], r.transaction_type, r.account_id, r.amount, r.transaction_source)
        for r in df.collect()
    ]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def chart():
    return [
        account(10, "Accounts Receivable", classification="Asset"),
        account(9, "Accounts Receivable", classification="Asset", sub=True),
        account(11, "Accounts Payable"),
        account(55, "Income"),
        account(44, "Income"),
        account(60, "Expense"),
        account(70, "Bank"),
        account(71, "Credit Card"),
        account(80, "Other Current Asset", sub_type="UndepositedFunds"),
    ]


def invoice(id=1, **kw):
    row = {"id": id, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 98000.0,
           "customer_id": 7}
    row.update(kw)
    return row


def test_invoice_with_discount_posts_six_legs(spark):
    # Two sales on account 55, a subtotal and a discount on account 44.
    b = build(spark, {
        "accounts": chart(),
        "invoices": [invoice()],
        "invoice_lines": [
            {"invoice_id": 1, "index": 0, "source_relation": "c1", "detail_type": "SalesItemLineDetail",
             "amount": 80000.0, "sales_item_account_id": 55},
            {"invoice_id": 1, "index": 1, "source_relation": "c1", "detail_type": "SalesItemLineDetail",
             "amount": 32000.0, "sales_item_account_id": 55},
            {"invoice_id": 1, "index": 2, "source_relation": "c1", "detail_type": "SubTotalLineDetail",
             "amount": 112000.0},
            {"invoice_id": 1, "index": 3, "source_relation": "c1", "detail_type": "DiscountLineDetail",
             "amount": 14000.0, "discount_account_id": 44},
        ],
    })
    assert legs(b.invoice_postings) == [
        ("1", 0, "credit", "55", D("80000.0000"), "invoice"),
        ("1", 0, "debit", "10", D("80000.0000"), "invoice"),
        ("1", 1, "credit", "55", D("32000.0000"), "invoice"),
        ("1", 1, "debit", "10", D("32000.0000"), "invoice"),
        ("1", 3, "credit", "10", D("14000.0000"), "invoice discount"),
        ("1", 3, "debit", "44", D("14000.0000"), "invoice discount"),
    ]
    ar = b.general_ledger.where("account_id = '10'").groupBy().sum("adjusted_amount").collect()[0][0]
    assert ar == D("98000.0000")


def test_invoice_line_kind_without_detail_type(spark):
    items = [
        {"id": 1, "source_relation": "c1", "name": "parent", "type": "Category", "income_account_id": 55},
        {"id": 2, "source_relation": "c1", "name": "child", "type": "Service", "parent_item_id": 1},
    ]
    b = build(spark, {
        "accounts": chart(),
        "catalog_items": items,
        "invoices": [invoice()],
        "invoice_lines": [
            # parent item's income account makes it a sale, though it is never posted to
            {"invoice_id": 1, "index": 0, "source_relation": "c1", "amount": 5.0, "sales_item_item_id": 2},
            # only a discount account: a discount
            {"invoice_id": 1, "index": 1, "source_relation": "c1", "amount": 2.0, "discount_account_id": 44},
            # nothing resolves: not posted
            {"invoice_id": 1, "index": 2, "source_relation": "c1", "amount": 9.0},
            # a description line still posts, with a NULL amount
            {"invoice_id": 1, "index": 3, "source_relation": "c1", "detail_type": "DescriptionOnly"},
        ],
    })
    assert legs(b.invoice_postings) == [
        ("1", 0, "credit", None, D("5.0000"), "invoice"),
        ("1", 0, "debit", "10", D("5.0000"), "invoice"),
        ("1", 1, "credit", "10", D("2.0000"), "invoice discount"),
        ("1", 1, "debit", "44", D("2.0000"), "invoice discount"),
        ("1", 3, "credit", None, None, "invoice"),
        ("1", 3, "debit", "10", None, "invoice"),
    ]


def test_lines_of_deleted_or_missing_invoices_post_nothing(spark):
    b = build(spark, {
        "accounts": chart(),
        "invoices": [invoice(1, _deleted=True), invoice(2, _deleted=None)],
        "invoice_lines": [
            {"invoice_id": 1, "index": 0, "source_relation": "c1", "amount": 1.0, "account_id": 55},
            {"invoice_id": 2, "index": 0, "source_relation": "c1", "amount": 2.0, "account_id": 55},
            {"invoice_id": 3, "index": 0, "source_relation": "c1", "amount": 3.0, "account_id": 55},
        ],
    })
    assert {r.transaction_id for r in b.invoice_postings.collect()} == {"2"}


def test_bill_expense_account_chain(spark):
    items = [
        {"id": 1, "source_relation": "c1", "name": "p", "type": "Category", "expense_account_id": 61,
         "income_account_id": 62},
        {"id": 2, "source_relation": "c1", "name": "asset", "type": "Inventory", "asset_account_id": 63,
         "expense_account_id": 64},
        {"id": 3, "source_relation": "c1", "name": "exp", "type": "Service", "expense_account_id": 64},
        {"id": 4, "source_relation": "c1", "name": "child", "type": "Service", "parent_item_id": 1},
        {"id": 5, "source_relation": "c1", "name": "inc", "type": "Service", "income_account_id": 65},
        {"id": 6, "source_relation": "c1", "name": "p2", "type": "Category", "income_account_id": 66},
        {"id": 7, "source_relation": "c1", "name": "child2", "type": "Service", "parent_item_id": 6},
    ]
    lines = [
        {"bill_id": 1, "index": 0, "source_relation": "c1", "amount": 1.0, "account_expense_account_id": 60,
         "item_expense_item_id": 2},
        {"bill_id": 1, "index": 1, "source_relation": "c1", "amount": 1.0, "item_expense_item_id": 2},
        {"bill_id": 1, "index": 2, "source_relation": "c1", "amount": 1.0, "item_expense_item_id": 3},
        {"bill_id": 1, "index": 3, "source_relation": "c1", "amount": 1.0, "item_expense_item_id": 4},
        {"bill_id": 1, "index": 4, "source_relation": "c1", "amount": 1.0, "item_expense_item_id": 7},
        {"bill_id": 1, "index": 5, "source_relation": "c1", "amount": 1.0, "item_expense_item_id": 5},
    ]
    b = build(spark, {
        "accounts": chart(),
        "catalog_items": items,
        "bills": [{"id": 1, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD",
                   "total_amount": 6.0, "vendor_id": 3, "payable_account_id": 11}],
        "bill_lines": lines,
    })
    debits = {r["index"]: r.account_id for r in b.bill_postings.where("transaction_type = 'debit'").collect()}
    assert debits == {0: "60", 1: "63", 2: "64", 3: "61", 4: "66", 5: "65"}
    credits = {r.account_id for r in b.bill_postings.where("transaction_type = 'credit'").collect()}
    assert credits == {"11"}


def test_payment_and_bill_payment_accounts(spark):
    b = build(spark, {
        "accounts": chart(),
        "payments": [
            {"id": 1, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 5.0,
             "customer_id": 7, "deposit_to_account_id": 80, "receivable_account_id": 12},
            {"id": 2, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 6.0,
             "customer_id": 7},
            {"id": 3, "source_relation": "c1", "transaction_date": DAY, "currency_id": "EUR", "total_amount": 7.0,
             "customer_id": 7, "exchange_rate": 1.25},
        ],
        "bill_payments": [
            {"id": 1, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 5.0,
             "vendor_id": 3, "credit_card_account_id": 71, "check_bank_account_id": 70},
            {"id": 2, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 5.0,
             "vendor_id": 3, "check_bank_account_id": 70},
            {"id": 3, "source_relation": "c1", "transaction_date": DAY, "currency_id": "USD", "total_amount": 5.0,
             "vendor_id": 3},
        ],
    })
    pay = {(r.transaction_id, r.transaction_type): (r.account_id, r.converted_amount)
           for r in b.payment_postings.collect()}
    assert pay[("1", "debit")] == ("80", D("5.00000000"))
    assert pay[("1", "credit")][0] == "12"
    assert pay[("2", "debit")][0] is None
    assert pay[("2", "credit")][0] == "10"
    assert pay[("3", "credit")] == (None, D("8.75000000"))
    bp = {(r.transaction_id, r.transaction_type): r.account_id for r in b.bill_payment_postings.collect()}
    assert bp == {("1", "debit"): "11", ("1", "credit"): "71", ("2", "debit"): "11", ("2", "credit"): "70",
                  ("3", "debit"): "11", ("3", "credit"): None}


def test_control_accounts_pick_lowest_numeric_id_and_count_candidates(spark):
    b = build(spark, {"accounts": [
        account(10, "Accounts Receivable"),
        account(9, "Accounts Receivable"),
        account(8, "Accounts Receivable", sub=True),
        account(7, "Accounts Receivable", active=False),
        account(6, "Accounts Receivable", active=None),
        account(5, "Accounts Receivable", currency="EUR"),
        account(4, "Accounts Receivable", deleted=True),
        account(30, "Other Current Asset", sub_type="UndepositedFunds", currency="EUR"),
    ]})
    got = {(r.role, r.currency_id): (r.account_id, r.candidate_count) for r in b.control_accounts.collect()}
    assert got == {("AR", "USD"): ("9", 2), ("AR", "EUR"): ("5", 1), ("UF", None): ("30", 1)}

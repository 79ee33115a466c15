"""Monthly balances, retained earnings and settlements on hand-written rows (values made up)."""

import datetime as dt
from decimal import Decimal

from rows import account, build

D = Decimal


def _journal(spark):
    # Company c1: a sale in January and March; company c2 (same ids): a bill in February.
    accounts = []
    for c in ("c1", "c2"):
        accounts += [
            account(10, "Accounts Receivable", company=c),
            account(11, "Accounts Payable", company=c),
            account(55, "Income", company=c),
            account(60, "Expense", company=c),
        ]
    def inv(id, day, amt):
        return {"id": id, "source_relation": "c1", "transaction_date": day, "currency_id": "USD",
                "total_amount": amt, "customer_id": 1}

    return build(spark, {
        "accounts": accounts,
        "invoices": [inv(1, dt.date(2025, 1, 5), 100.0), inv(2, dt.date(2025, 3, 9), 50.0)],
        "invoice_lines": [
            {"invoice_id": 1, "index": 0, "source_relation": "c1", "amount": 100.0, "account_id": 55,
             "sales_item_class_id": 0},
            {"invoice_id": 2, "index": 0, "source_relation": "c1", "amount": 50.0, "account_id": 55},
            {"invoice_id": 2, "index": 1, "source_relation": "c1", "detail_type": "DescriptionOnly"},
        ],
        "bills": [{"id": 1, "source_relation": "c2", "transaction_date": dt.date(2025, 2, 1), "currency_id": "USD",
                   "total_amount": 30.0, "vendor_id": 1, "payable_account_id": 11}],
        "bill_lines": [{"bill_id": 1, "index": 0, "source_relation": "c2", "amount": 30.0,
                        "account_expense_account_id": 60}],
    })


def test_period_balances_fill_quiet_months(spark):
    b = _journal(spark)
    rows = b.ledger_period_balances.collect()
    # months Jan..Mar for every series, across both companies
    assert {r.period_first_day for r in rows} == {dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)}
    ar = {r.period_first_day: (r.period_beginning_balance, r.period_net_change, r.period_ending_balance)
          for r in rows if r.source_relation == "c1" and r.account_id == "10" and r.class_id == "0"}
    assert ar == {
        dt.date(2025, 1, 1): (D("0"), D("100"), D("100")),
        dt.date(2025, 2, 1): (D("100"), D("0"), D("100")),
        dt.date(2025, 3, 1): (D("100"), D("0"), D("100")),
    }
    # class NULL and class '0' are separate series
    null_class = [r for r in rows if r.source_relation == "c1" and r.account_id == "10" and r.class_id is None]
    assert sorted(r.period_ending_balance for r in null_class) == [D("0"), D("0"), D("50")]
    # income accounts carry no balance
    assert all(r.period_ending_balance == 0 for r in rows if r.account_id == "55")
    # legs without an account form a series of zeros
    assert all(r.period_net_change == 0 for r in rows if r.account_id is None)


def test_balance_intervals_do_not_grow_with_the_span(spark):
    from ledgerloom.functions.money import CONVERTED, MONEY
    from ledgerloom.operators.periods import balance_intervals, balances_by_month

    b = _journal(spark)
    day = lambda year, month: dt.date(year, month, 1)
    # a date mistyped by more than a century, and one that is missing
    rows = [("c1", "10", None, day(1900, 1), 5), ("c1", "10", None, day(2025, 3), 7), ("c1", "11", "0", day(2025, 2), 1),
            ("c1", "11", "0", None, 9), ("c1", None, None, day(2025, 1), 3)]
    totals = spark.createDataFrame(rows, "source_relation string, account_id string, class_id string, period_first_day date, net int")
    totals = totals.select("*", totals.net.cast(MONEY).alias("_net"), totals.net.cast(CONVERTED).alias("_net_conv")).drop("net")
    intervals = balance_intervals(totals, b.account_classifications)
    assert sorted((r.account_id or "", r.first_month, r.last_month, int(r.balance)) for r in intervals.collect()) == [
        ("", day(1900, 1), day(2024, 12), 0), ("", day(2025, 1), day(2025, 3), 0),
        ("10", day(1900, 1), day(2025, 2), 5), ("10", day(2025, 3), day(2025, 3), 12),
        ("11", day(1900, 1), day(2025, 1), 0), ("11", day(2025, 2), day(2025, 3), 1),
    ]
    every_month = balances_by_month(intervals)
    assert every_month.count() == 3 * (125 * 12 + 3)
    late = balances_by_month(intervals, since="2025-02-14", until="2025-03-01")
    assert late.count() == 6
    assert late.exceptAll(every_month.where("period_first_day >= '2025-02-01'")).count() == 0


def test_retained_earnings_per_company(spark):
    b = _journal(spark)
    re = {(r.source_relation, r.period_first_day): (r.period_beginning_balance, r.period_net_change,
                                                    r.period_ending_balance)
          for r in b.retained_earnings.collect()}
    assert re[("c1", dt.date(2025, 1, 1))] == (None, D("100"), D("100"))
    assert re[("c1", dt.date(2025, 3, 1))] == (D("100"), D("50"), D("150"))
    assert re[("c2", dt.date(2025, 1, 1))] == (None, D("0"), D("0"))
    assert re[("c2", dt.date(2025, 2, 1))] == (D("0"), D("-30"), D("-30"))


def test_balance_sheet_balances_when_every_account_is_known(spark):
    b = _journal(spark)
    from ledgerloom.operators.checks import accounting_equation_check

    assert accounting_equation_check(b.balance_sheet).count() == 0
    cf = {(r.source_relation, r.account_id, r.class_id, r.cash_flow_period): r
          for r in b.cash_flow_statement.collect()}
    jan = cf[("c1", "10", "0", dt.date(2025, 1, 1))]
    assert (jan.cash_flow_type, jan.cash_flow_ordinal, jan.cash_beginning_period, jan.cash_net_period) == (
        "Operating", 2, D("0"), D("100"))
    re = cf[("c1", "9999", None, dt.date(2025, 3, 1))]
    assert (re.cash_flow_type, re.cash_beginning_period, re.cash_net_period) == ("Operating", D("100"), D("50"))


def test_settlement_counts_repeated_lines_once(spark):
    def bill(id, bal, due):
        return {"id": id, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 1), "due_date": due,
                "currency_id": "EUR", "exchange_rate": 1.5, "total_amount": 100.0, "balance": bal, "vendor_id": 1}

    b = build(spark, {
        "vendor_list": [{"id": 1, "source_relation": "c1", "display_name": "V", "balance": 5.0}],
        "bills": [bill(1, 40.0, dt.date(2025, 2, 1)), bill(2, 0.0, dt.date(2025, 2, 1)),
                  bill(3, -3.0, None), bill(4, 10.0, dt.date(2025, 6, 30))],
        "bill_payments": [
            {"id": 1, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 10), "currency_id": "EUR",
             "exchange_rate": 2.0, "total_amount": 60.0, "vendor_id": 1},
            {"id": 2, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 20), "currency_id": "EUR",
             "total_amount": 5.0, "vendor_id": 1, "_deleted": True},
        ],
        "bill_payment_lines": [
            {"bill_payment_id": 1, "index": 0, "source_relation": "c1", "bill_id": 1, "amount": 60.0},
            {"bill_payment_id": 1, "index": 0, "source_relation": "c1", "bill_id": 1, "amount": 60.0},
            {"bill_payment_id": 2, "index": 0, "source_relation": "c1", "bill_id": 1, "amount": 5.0},
        ],
    })
    rows = {r.transaction_id: r for r in b.ap_ar_enhanced("2025-06-30").collect()}
    one = rows["1"]
    assert (one.total_current_payment, one.total_current_converted_payment) == (D("60"), D("120"))
    assert (one.initial_payment_date, one.total_converted_amount) == (dt.date(2025, 1, 10), D("150"))
    assert (one.is_overdue, one.days_overdue, one.customer_vendor_name) == (True, 149, "V")
    assert (rows["2"].is_overdue, rows["2"].total_current_payment, rows["2"].initial_payment_date) == (
        False, D("0"), None)
    assert rows["3"].is_overdue is False  # no due date
    assert rows["4"].is_overdue is False  # due exactly on the report date


def test_report_options_estimates_departments_addresses(spark):
    from ledgerloom.config import LedgerSettings

    b = build(spark, {
        "customer_list": [{"id": 1, "source_relation": "c1", "display_name": "C", "fully_qualified_name": "C"}],
        "vendor_list": [{"id": 1, "source_relation": "c1", "display_name": "V", "billing_address_id": 8}],
        "addresses": [{"id": 8, "source_relation": "c1", "city": "Oslo", "country": "NO", "line_1": "Gate 1",
                       "line_2": " B"},
                      {"id": 9, "source_relation": "c1", "city": "Bergen", "country": "NO", "line_1": "Vei 2"}],
        "departments": [{"id": 4, "source_relation": "c1", "name": "Ops", "fully_qualified_name": "Ops"}],
        "bills": [{"id": 1, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 1), "currency_id": "USD",
                   "total_amount": 10.0, "balance": 10.0, "vendor_id": 1, "department_id": 4}],
        "invoices": [{"id": 1, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 1),
                      "currency_id": "EUR", "total_amount": 10.0, "balance": 0.0, "customer_id": 1,
                      "billing_address_id": 9, "delivery_type": "Email"},
                     {"id": 2, "source_relation": "c1", "transaction_date": dt.date(2025, 1, 1),
                      "currency_id": "EUR", "total_amount": 5.0, "balance": 5.0, "customer_id": 1}],
        "estimates": [{"id": 5, "source_relation": "c1", "transaction_date": dt.date(2024, 12, 1),
                       "currency_id": "EUR", "exchange_rate": 2.0, "total_amount": 7.0,
                       "transaction_status": "Closed"},
                      {"id": 6, "source_relation": "c1", "transaction_date": dt.date(2024, 12, 2),
                       "currency_id": "EUR", "total_amount": 3.0, "transaction_status": "Accepted"}],
        # two estimates for invoice 1, one link delivered twice
        "invoice_linked_txns": [{"invoice_id": 1, "index": 0, "source_relation": "c1", "estimate_id": 5},
                                {"invoice_id": 1, "index": 0, "source_relation": "c1", "estimate_id": 5},
                                {"invoice_id": 1, "index": 1, "source_relation": "c1", "estimate_id": 6}],
    }, LedgerSettings(use_estimates=True, use_departments=True, use_addresses=True))
    rows = b.ap_ar_enhanced("2025-06-30").collect()
    assert len(rows) == 4
    inv = {r.estimate_id: r for r in rows if r.transaction_type == "invoice" and r.transaction_id == "1"}
    assert set(inv) == {"5", "6"}
    assert (inv["5"].estimate_status, inv["5"].estimate_total_amount, inv["5"].estimate_total_converted_amount) == (
        "Closed", D("7"), D("14"))
    assert (inv["6"].customer_vendor_address_city, inv["6"].delivery_type) == ("Bergen", "Email")
    lone = [r for r in rows if r.transaction_id == "2" and r.transaction_type == "invoice"][0]
    assert (lone.estimate_id, lone.estimate_total_amount) == (None, D("0"))
    bill = [r for r in rows if r.transaction_type == "bill"][0]
    assert (bill.department_name, bill.customer_vendor_address_line, bill.estimate_total_amount) == (
        "Ops", "Gate 1 B", None)


def test_legs_without_date_or_document_stay_in_the_running_balances(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.types import DecimalType

    from ledgerloom.functions.running import running_totals

    rows = [("a", None, "1", 1), ("a", dt.date(2026, 1, 1), None, 2), ("a", dt.date(2026, 1, 1), "1", 4), (None, None, None, 8)]
    df = spark.createDataFrame(rows, "account string, day date, doc string, amount long")
    out = running_totals(df, series=["account"], day="day", document=F.col("doc"), within_order=[F.col("amount")],
                         values={"total": ("amount", DecimalType(19, 4))})
    assert sorted((r.amount, int(r.total)) for r in out.collect()) == [(1, 1), (2, 3), (4, 7), (8, 8)]

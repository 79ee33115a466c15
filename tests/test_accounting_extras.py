"""Trial balance, department totals, drift checks and catalog tables on a few rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import account, build

from ledgerloom.config import LedgerSettings
from ledgerloom.operators import checks

DAY = dt.date(2026, 3, 5)
TABLES = {
    "accounts": [account(1, "Expense", classification="Expense"), account(2, "Accounts Payable", classification="Liability")],
    "bills": [{"id": 7, "source_relation": "c1", "transaction_date": DAY, "department_id": 4, "total_amount": 10.0,
               "payable_account_id": 2}],
    "bill_lines": [{"bill_id": 7, "index": i, "source_relation": "c1", "amount": a, "account_expense_account_id": 1}
                   for i, a in enumerate([6.0, 4.0, None])],
    "departments": [{"id": 4, "source_relation": "c1", "name": "Ops", "fully_qualified_name": "Group:Ops"}],
}


@pytest.fixture(scope="module")
def books(spark):
    return build(spark, TABLES, LedgerSettings(use_departments=True))


def test_trial_balance_sums_each_account(books):
    rows = {r.account_id: (r.debit_total, r.credit_total) for r in books.trial_balance.collect()}
    assert rows == {"1": (Decimal(10), Decimal(0)), "2": (Decimal(0), Decimal(10))}


def test_lines_and_totals_carry_department_names(books):
    assert {r.department_name for r in books.expenses_sales_enhanced.collect()} == {"Group:Ops"}
    (total,) = books.department_expenses_sales.collect()
    assert (total.department_name, total.period_first_day, total.line_count, total.amount) == (
        "Group:Ops", dt.date(2026, 3, 1), 3, Decimal(10))


def test_drift_reports_a_changed_document_unless_excluded(books):
    old = books.ledger_entries
    new = old.withColumn("adjusted_amount", F.col("adjusted_amount") + F.when(F.col("account_id") == "1", 1).otherwise(0))
    drifted = checks.ledger_transaction_drift(old, new).collect()
    assert [(r.transaction_id, r.new_amount - r.old_amount) for r in drifted] == [("7", Decimal(2))]
    assert checks.ledger_transaction_drift(old, new, exclude_types=["Expense"]).isEmpty()
    assert checks.ledger_transaction_drift(old, new, ignore_from="2026-03-01").isEmpty()
    periods = books.general_ledger_by_period
    assert checks.period_balance_drift(periods, periods).isEmpty()
    missing = checks.period_balance_drift(periods.where("account_id <> '1'"), periods).collect()
    assert [(r.account_id, r.old_net_change, r.new_net_change) for r in missing] == [("1", None, Decimal(10))]

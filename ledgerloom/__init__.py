"""ledgerloom: accounting analytics on Spark.

Turns raw accounting records (invoices, payments, bills, bill payments and
their lines, plus the chart of accounts, items, customers and vendors) of
several companies into a double-entry general ledger and the reports built on
it: monthly balances, profit and loss, balance sheet, cash flow, payables and
receivables, and line-level expenses and sales.  Every step is a DataFrame
transformation, so Catalyst plans it and Spark runs it at cluster scale.
"""

from ledgerloom.config import LedgerSettings

__all__ = ["LedgerSettings"]
__version__ = "0.1.0"

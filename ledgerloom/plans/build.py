"""One build: every report of one set of staged sources, as lazy DataFrames.

``LedgerBuild`` wires the operators together for one configuration.  Each
property is built on first use and reused afterwards, so a caller that needs
several reports shares one plan for the common parts.  Nothing is computed
until an action runs; callers that write several reports should persist the
ledger between them (see ``plans.refresh``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.legs import conform_postings
from ledgerloom.operators import accounts, checks, ledger, lines, overrides, periods, postings, settlement, statements
from ledgerloom.session import stored, temporary_tables
from ledgerloom.sources.staging import Sources


# Document kinds whose lines feed the expense report and the sales report.
EXPENSE_KINDS = ("bill", "purchase", "journal_entry", "deposit", "vendor_credit")
SALES_KINDS = ("invoice", "sales_receipt", "refund_receipt", "credit_memo")


class LedgerBuild:
    """``ordinal_overrides`` and ``cash_flow_overrides`` (see ``sources.overrides``) replace the built-in rules."""

    def __init__(
        self,
        sources: Sources,
        settings: LedgerSettings = DEFAULT_SETTINGS,
        ordinal_overrides: DataFrame | None = None,
        cash_flow_overrides: DataFrame | None = None,
    ):
        self.sources = sources
        self.settings = settings
        self.ordinal_overrides = ordinal_overrides
        self.cash_flow_overrides = cash_flow_overrides

    # dimensions -----------------------------------------------------------
    @cached_property
    def account_classifications(self) -> DataFrame:
        return accounts.account_classifications(self.sources["accounts"])

    @cached_property
    def item_parent_accounts(self) -> DataFrame:
        return accounts.item_parent_accounts(self.sources["catalog_items"], self.settings)

    @cached_property
    def control_accounts(self) -> DataFrame:
        return accounts.control_accounts(self.sources["accounts"], self.settings)

    # postings -------------------------------------------------------------
    @cached_property
    def bundle_income_accounts(self) -> DataFrame:
        s = self.sources
        return accounts.bundle_income_accounts(s["bundle_items"], s["catalog_items"], s["accounts"], self.settings)

    @cached_property
    def invoice_postings(self) -> DataFrame:
        s = self.sources
        bundles = None
        if self.settings.expand_invoice_bundles:
            bundles = (s["invoice_line_bundles"], self.bundle_income_accounts)
        return postings.invoice_postings(
            s["invoices"], s["invoice_lines"], self.item_parent_accounts, self.control_accounts, self.settings,
            bundles,
        )

    @cached_property
    def payment_postings(self) -> DataFrame:
        return postings.payment_postings(self.sources["payments"], self.control_accounts, self.settings)

    @cached_property
    def bill_postings(self) -> DataFrame:
        s = self.sources
        return postings.bill_postings(s["bills"], s["bill_lines"], self.item_parent_accounts, self.settings)

    @cached_property
    def bill_payment_postings(self) -> DataFrame:
        return postings.bill_payment_postings(self.sources["bill_payments"], self.control_accounts, self.settings)

    # Kinds that are off by default; each reads its own raw tables.
    @cached_property
    def purchase_postings(self) -> DataFrame:
        s = self.sources
        return postings.purchase_postings(s["purchases"], s["purchase_lines"], self.item_parent_accounts,
                                          self.settings)

    @cached_property
    def credit_memo_postings(self) -> DataFrame:
        s = self.sources
        return postings.credit_memo_postings(s["credit_memos"], s["credit_memo_lines"], self.item_parent_accounts,
                                             self.control_accounts, self.settings)

    @cached_property
    def deposit_postings(self) -> DataFrame:
        s = self.sources
        return postings.deposit_postings(s["deposits"], s["deposit_lines"], self.control_accounts, self.settings)

    @cached_property
    def journal_entry_postings(self) -> DataFrame:
        s = self.sources
        return postings.journal_entry_postings(s["journal_entries"], s["journal_entry_lines"], self.settings)

    @cached_property
    def refund_receipt_postings(self) -> DataFrame:
        s = self.sources
        return postings.refund_receipt_postings(s["refund_receipts"], s["refund_receipt_lines"],
                                                self.item_parent_accounts, self.settings)

    @cached_property
    def sales_receipt_postings(self) -> DataFrame:
        s = self.sources
        return postings.sales_receipt_postings(s["sales_receipts"], s["sales_receipt_lines"],
                                               self.item_parent_accounts, self.settings)

    @cached_property
    def transfer_postings(self) -> DataFrame:
        return postings.transfer_postings(self.sources["transfers"], self.settings)

    @cached_property
    def vendor_credit_postings(self) -> DataFrame:
        s = self.sources
        return postings.vendor_credit_postings(s["vendor_credits"], s["vendor_credit_lines"],
                                               self.item_parent_accounts, self.settings)

    @cached_property
    def credit_card_payment_postings(self) -> DataFrame:
        return postings.credit_card_payment_postings(self.sources["credit_card_payments"], self.settings)

    @cached_property
    def tax_accounts(self) -> DataFrame:
        s = self.sources
        if self.settings.use_tax_agencies:
            return accounts.tax_accounts(s["accounts"], s["tax_rates"], s["tax_agencies"], self.settings)
        return accounts.tax_accounts(s["accounts"], settings=self.settings)

    def tax_postings_of(self, kind: str) -> DataFrame:
        """Tax legs of one document kind, by its name in ``LedgerSettings.tax_posting_sources``."""
        s, st, tm = self.sources, self.settings, self.tax_accounts
        rules = {
            "invoice": lambda: postings.invoice_tax_postings(s["invoices"], s["invoice_tax_lines"], tm,
                                                             self.control_accounts, st),
            "journal_entry": lambda: postings.journal_entry_tax_postings(s["journal_entries"],
                                                                         s["journal_entry_tax_lines"], tm, st),
            "purchase": lambda: postings.purchase_tax_postings(s["purchases"], s["purchase_tax_lines"],
                                                               s["purchase_lines"], self.item_parent_accounts, st),
            "refund_receipt": lambda: postings.refund_receipt_tax_postings(s["refund_receipts"],
                                                                           s["refund_receipt_tax_lines"], tm, st),
            "sales_receipt": lambda: postings.sales_receipt_tax_postings(s["sales_receipts"],
                                                                         s["sales_receipt_tax_lines"], tm, st),
        }
        return rules[kind]()

    def postings_of(self, kind: str) -> DataFrame:
        """Posting legs of one document kind, by its name in ``LedgerSettings.posting_sources``."""
        return getattr(self, f"{kind}_postings")

    @cached_property
    def all_postings(self) -> DataFrame:
        parts = [self.postings_of(k) for k in self.settings.posting_sources]
        parts += [self.tax_postings_of(k) for k in self.settings.tax_posting_sources]
        return postings.union_postings(parts)

    # ledger ---------------------------------------------------------------
    @cached_property
    def ledger_entries(self) -> DataFrame:
        return ledger.ledger_entries(self.all_postings, self.account_classifications, self.settings)

    @cached_property
    def stored_postings(self) -> DataFrame:
        """Posting legs written to the shared folder and read back (runs one job).

        The running balances and comparisons of builds read the legs twice;
        reading Parquet avoids posting every document twice and cuts the lineage
        of everything built on the ledger.  What follows from a leg and its
        account is added when the legs are read, which keeps the table small.

        Only legs of invoices and their taxes, which share a label, can have
        keys in common with bundle components.  They are written first: joined by
        document, they are where their keys are compared, without another shuffle.
        """
        if not self.settings.expand_invoice_bundles or "invoice" not in self.settings.posting_sources:
            return stored(self.all_postings, "postings")
        taxes = self.settings.tax_posting_sources
        invoices = [self.invoice_postings, *[self.tax_postings_of(k) for k in taxes if k == "invoice"]]
        others = [self.postings_of(k) for k in self.settings.posting_sources if k != "invoice"]
        others += [self.tax_postings_of(k) for k in taxes if k != "invoice"]
        keyed = ledger.keyed_postings(postings.union_postings(invoices))
        more = [conform_postings(postings.union_postings(others), keep_parent_index=True)] if others else []
        return stored(keyed, "postings", *more, **{"spark.sql.requireAllClusterKeysForCoPartition": "false"})

    @cached_property
    def stored_entries(self) -> DataFrame:
        """``ledger_entries`` on top of the stored postings."""
        return self.described_entries(self.stored_postings)

    def described_entries(self, keyed: DataFrame) -> DataFrame:
        """``ledger_entries`` on top of keyed postings."""
        legs = ledger.described_legs(keyed, self.account_classifications, self.settings)
        return legs.select(*ledger.ENTRY_COLUMNS)

    @cached_property
    def general_ledger(self) -> DataFrame:
        return ledger.general_ledger(self.stored_postings, self.account_classifications, self.settings)

    @cached_property
    def ledger_slices(self) -> list[Column]:
        """Conditions that split the ledger by date, so that it can be written in parts."""
        return ledger.date_slices(self.stored_postings)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return periods.stored_monthly_totals(self.ledger_entries)

    @cached_property
    def month_spine(self) -> DataFrame:
        return periods.month_spine(self.monthly_totals)

    @cached_property
    def balance_intervals(self) -> DataFrame:
        return periods.balance_intervals(self.monthly_totals, self.account_classifications)

    @cached_property
    def ledger_period_balances(self) -> DataFrame:
        return periods.balances_by_month(self.balance_intervals)

    @cached_property
    def retained_earnings(self) -> DataFrame:
        return periods.retained_earnings(self.ledger_period_balances)

    @cached_property
    def general_ledger_by_period(self) -> DataFrame:
        by_period = periods.general_ledger_by_period(self.ledger_period_balances, self.retained_earnings)
        if self.ordinal_overrides is None:
            return by_period
        return overrides.statement_ordinals(by_period, self.ordinal_overrides, self.settings)

    # statements -----------------------------------------------------------
    @cached_property
    def profit_and_loss(self) -> DataFrame:
        return statements.profit_and_loss(self.general_ledger_by_period)

    @cached_property
    def balance_sheet(self) -> DataFrame:
        return statements.balance_sheet(self.general_ledger_by_period)

    @cached_property
    def cash_flow_statement(self) -> DataFrame:
        if self.cash_flow_overrides is None:
            return statements.cash_flow_statement(self.balance_sheet)
        typed = overrides.cash_flow_types(self.balance_sheet, self.cash_flow_overrides, self.settings)
        return statements.cash_flow_statement(self.balance_sheet, typed)

    @cached_property
    def trial_balance(self) -> DataFrame:
        return statements.trial_balance(self.all_postings, self.account_classifications)

    @cached_property
    def financial_statements(self) -> DataFrame:
        return statements.stacked_statements(self.profit_and_loss, self.balance_sheet, self.cash_flow_statement)

    def balance_sheet_totals(self, as_of: dt.date | str | None = None) -> DataFrame:
        return statements.balance_sheet_totals(self.general_ledger_by_period, as_of)

    def income_statement_totals(self, start=None, end=None) -> DataFrame:
        return statements.income_statement_totals(self.general_ledger_by_period, start, end)

    # lines ------------------------------------------------------------------
    @cached_property
    def bill_expense_lines(self) -> DataFrame:
        s = self.sources
        return lines.bill_expense_lines(s["bills"], s["bill_lines"], s["catalog_items"], self.settings)

    @cached_property
    def invoice_sales_lines(self) -> DataFrame:
        s = self.sources
        return lines.invoice_sales_lines(s["invoices"], s["invoice_lines"], s["catalog_items"], self.settings)

    def _line_view(self, kind: str) -> DataFrame:
        s, st = self.sources, self.settings
        views = {
            "bill": lambda: self.bill_expense_lines,
            "invoice": lambda: self.invoice_sales_lines,
            "purchase": lambda: lines.purchase_lines(s["purchases"], s["purchase_lines"], s["catalog_items"], st),
            "journal_entry": lambda: lines.journal_entry_lines(s["journal_entries"], s["journal_entry_lines"]),
            "deposit": lambda: lines.deposit_lines(s["deposits"], s["deposit_lines"]),
            "vendor_credit": lambda: lines.vendor_credit_lines(s["vendor_credits"], s["vendor_credit_lines"],
                                                               s["catalog_items"], st),
            "sales_receipt": lambda: lines.sales_receipt_lines(s["sales_receipts"], s["sales_receipt_lines"],
                                                               s["catalog_items"], st),
            "refund_receipt": lambda: lines.refund_receipt_lines(s["refund_receipts"], s["refund_receipt_lines"],
                                                                 s["catalog_items"], st),
            "credit_memo": lambda: lines.credit_memo_lines(s["credit_memos"], s["credit_memo_lines"],
                                                           s["catalog_items"], st),
        }
        return views[kind]()

    def _stack_lines(self, kinds: tuple[str, ...]) -> DataFrame:
        enabled = [k for k in kinds if k in self.settings.posting_sources]
        if not enabled:
            return self._line_view(kinds[0]).limit(0)
        out = self._line_view(enabled[0])
        for k in enabled[1:]:
            out = out.unionByName(self._line_view(k))
        return out

    @cached_property
    def expense_lines(self) -> DataFrame:
        s = self.sources
        return lines.expense_lines(
            self._stack_lines(EXPENSE_KINDS), self.account_classifications, s["customer_list"], s["vendor_list"],
            self.settings,
        )

    @cached_property
    def sales_lines(self) -> DataFrame:
        return lines.sales_lines(
            self._stack_lines(SALES_KINDS), self.account_classifications, self.sources["customer_list"],
            self.settings,
        )

    @cached_property
    def expenses_sales_enhanced(self) -> DataFrame:
        both = lines.expenses_sales_enhanced(self.expense_lines, self.sales_lines)
        if not self.settings.use_departments:
            return both
        return lines.with_department_names(both, self.sources["departments"], self.settings)

    @cached_property
    def department_expenses_sales(self) -> DataFrame:
        both = lines.expenses_sales_enhanced(self.expense_lines, self.sales_lines)
        return lines.department_totals(both, self.sources["departments"], self.settings)

    @cached_property
    def customer_job_margins(self) -> DataFrame:
        return lines.customer_margins(lines.expenses_sales_enhanced(self.expense_lines, self.sales_lines))

    # payables and receivables ---------------------------------------------
    @cached_property
    def bill_settlement(self) -> DataFrame:
        s = self.sources
        extra = ("department_id",) if self.settings.use_departments else ()
        return settlement.bill_settlement(s["bills"], s["bill_payments"], s["bill_payment_lines"], extra)

    @cached_property
    def invoice_settlement(self) -> DataFrame:
        s, st = self.sources, self.settings
        wanted = (("department_id", st.use_departments), ("billing_address_id", st.use_addresses),
                  ("delivery_type", st.use_estimates))
        extra = tuple(c for c, on in wanted if on)
        estimates = (s["estimates"], s["invoice_linked_txns"]) if st.use_estimates else (None, None)
        return settlement.invoice_settlement(s["invoices"], s["payments"], s["payment_lines"], extra, *estimates)

    def ap_ar_enhanced(self, as_of: dt.date | str | None = None) -> DataFrame:
        s, st = self.sources, self.settings
        return settlement.ap_ar_enhanced(
            self.bill_settlement, self.invoice_settlement, s["vendor_list"], s["customer_list"], as_of, st,
            s["departments"] if st.use_departments else None,
            s["addresses"] if st.use_addresses else None,
        )

    def payables_receivables_aging(self, as_of: dt.date | str | None = None) -> DataFrame:
        s = self.sources
        return settlement.payables_receivables_aging(
            self.bill_settlement, self.invoice_settlement, s["vendor_list"], s["customer_list"], as_of
        )

    @cached_property
    def customer_payment_patterns(self) -> DataFrame:
        return settlement.customer_payment_patterns(self.invoice_settlement, self.sources["customer_list"])

    @cached_property
    def estimate_billing(self) -> DataFrame:
        s = self.sources
        return settlement.estimate_billing(s["estimates"], s["invoice_linked_txns"], self.invoice_settlement)

    @cached_property
    def document_conversion(self) -> DataFrame:
        s = self.sources
        return settlement.document_conversion(s["invoices"], s["payments"], s["bills"], s["bill_payments"])


def build_diff(
    old: LedgerBuild, new: LedgerBuild, as_of: dt.date | str | None, exclude: Sequence[str] = (), ignore_from: dt.date | str | None = None
) -> DataFrame:
    """What differs between the row-level reports of two builds, see ``checks.report_build_diff``.

    The reports are compared one after another.  Both versions of a report are
    stored while they are compared and removed before the next one is built.
    """
    reports: dict[str, Callable[[LedgerBuild], DataFrame]] = {
        "general_ledger": lambda b: b.described_entries(stored(ledger.keyed_postings(b.all_postings), "postings")).drop("converted_amount"),
        "expenses_sales_enhanced": lambda b: stored(b.expenses_sales_enhanced, "expenses_sales_enhanced"),
        "ap_ar_enhanced": lambda b: stored(b.ap_ar_enhanced(as_of), "ap_ar_enhanced"),
    }
    parts = []
    for name, rows in reports.items():
        with temporary_tables(old.sources["accounts"].sparkSession):
            changed = checks.report_build_diff({name: rows(old)}, {name: rows(new)}, exclude, ignore_from)
            parts.append(stored(changed, "changed_rows", keep=True))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

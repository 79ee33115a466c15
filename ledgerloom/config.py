"""Settings that steer the accounting rules.

One frozen dataclass is passed to every operator that needs a choice the
user can make.  The defaults follow the common chart-of-accounts names.
"""

from __future__ import annotations

from dataclasses import dataclass, field


ALL_KINDS = (
    "invoice", "payment", "bill", "bill_payment", "purchase", "credit_memo", "deposit", "journal_entry",
    "refund_receipt", "sales_receipt", "transfer", "vendor_credit", "credit_card_payment",
)


@dataclass(frozen=True)
class LedgerSettings:
    # account_type that marks the payables control account
    payable_account_type: str = "Accounts Payable"
    # account_type that marks the receivables control account
    receivable_account_type: str = "Accounts Receivable"
    # account_sub_type of the undeposited-funds clearing account
    undeposited_funds_sub_type: str = "UndepositedFunds"
    # When set, postings in this currency are not converted (rate ignored).
    # Line reports and settlements always apply the document rate.
    home_currency: str | None = None
    # Document kinds that feed the general ledger and the line reports.  The
    # default covers the kinds whose tables are landed; the others are
    # "purchase", "credit_memo", "deposit", "journal_entry", "refund_receipt",
    # "sales_receipt", "transfer", "vendor_credit" and "credit_card_payment".
    posting_sources: tuple[str, ...] = field(
        default=("invoice", "payment", "bill", "bill_payment")
    )
    # Extra columns of the payables and receivables report: linked estimates
    # (one row per invoice and estimate), department names, billing addresses.
    use_estimates: bool = False
    use_departments: bool = False
    use_addresses: bool = False
    # Expand invoice lines into their bundle components when posting invoices.
    expand_invoice_bundles: bool = False
    # account_sub_type of product sales income, used to find a bundle's income account
    product_income_sub_type: str = "SalesOfProductIncome"
    # Document kinds whose tax lines post ("invoice", "journal_entry",
    # "purchase", "refund_receipt", "sales_receipt"); none by default.
    tax_posting_sources: tuple[str, ...] = ()
    # Resolve tax accounts through tax rates and agencies ("<agency> Payable")
    # rather than by company only.
    use_tax_agencies: bool = False
    # Names of the fallback tax liability accounts.
    sales_tax_account_name: str = "Sales Tax Payable"
    global_tax_account_name: str = "Global Tax Payable"
    # Dimensions with at most this many rows are broadcast; larger ones are
    # joined by shuffle with deterministic salting of hot keys.
    broadcast_row_limit: int = 2_000_000
    # Number of salt buckets used when a large dimension meets a skewed fact.
    salt_buckets: int = 16


DEFAULT_SETTINGS = LedgerSettings()

"""Chart of accounts, items and control accounts.

The chart of accounts is a reference table of bounded size (hundreds of rows
per company), so Spark can choose the joins within it by size.
The item list grows with the business and goes through the size-checked
dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings
from ledgerloom.functions.joins import dimension_join
from ledgerloom.functions.money import MONEY

# Account class derived from account_type when the source leaves
# classification empty; any other type stays unclassified.
CLASS_BY_TYPE = {
    "Asset": ["Bank", "Other Current Asset", "Fixed Asset", "Other Asset", "Accounts Receivable"],
    "Liability": ["Accounts Payable", "Credit Card", "Long Term Liability", "Other Current Liability"],
    "Equity": ["Equity"],
    "Revenue": ["Income", "Other Income"],
    "Expense": ["Expense", "Other Expense", "Cost of Goods Sold"],
}

# Default statement ordinals by account class.
ORDINAL_BY_CLASS = {"Asset": 1, "Liability": 2, "Equity": 3, "Revenue": 1, "Expense": 2}

ACCOUNT_COLUMNS = [
    "source_relation",
    "account_id",
    "account_number",
    "account_name",
    "fully_qualified_name",
    "account_type",
    "account_sub_type",
    "account_class",
    "financial_statement_helper",
    "transaction_type",
    "multiplier",
    "balance",
    "adjusted_balance",
    "is_sub_account",
    "is_active",
    "currency_id",
    "parent_account_number",
    "parent_account_name",
]


def derived_class() -> F.Column:
    chain = None
    for cls, types in CLASS_BY_TYPE.items():
        cond = F.col("account_type").isin(types)
        chain = F.when(cond, F.lit(cls)) if chain is None else chain.when(cond, F.lit(cls))
    return chain.otherwise(F.lit(None).cast("string"))


def account_classifications(accounts: DataFrame) -> DataFrame:
    """One row per live account with its class, statement, normal side and parent.

    ``accounts`` is the staged (live) chart.  A sub-account shows the number
    and qualified name of its live parent in the same company (NULL when the
    parent is missing); other accounts show their own.
    """
    cls = F.coalesce(F.col("classification"), derived_class())
    base = accounts.select(
        "source_relation",
        "account_id",
        "account_number",
        F.col("name").alias("account_name"),
        "fully_qualified_name",
        "account_type",
        "account_sub_type",
        cls.alias("account_class"),
        F.col("balance").cast(MONEY).alias("balance"),
        F.col("sub_account").alias("is_sub_account"),
        F.col("active").alias("is_active"),
        "currency_id",
        F.col("parent_account_id"),
    )
    parents = accounts.select(
        F.col("source_relation").alias("_p_company"),
        F.col("account_id").alias("_p_id"),
        F.col("account_number").alias("_p_number"),
        F.col("fully_qualified_name").alias("_p_name"),
    )
    joined = base.join(
        parents,
        (base["source_relation"] == parents["_p_company"]) & (base["parent_account_id"] == parents["_p_id"]),
        "left",
    )
    is_sub = F.coalesce(F.col("is_sub_account"), F.lit(False))
    fs = F.when(F.col("account_class").isin("Asset", "Liability", "Equity"), F.lit("balance_sheet")).otherwise(
        F.lit("income_statement")
    )
    side = F.when(F.col("account_class").isin("Asset", "Expense"), F.lit("debit")).otherwise(F.lit("credit"))
    mult = (
        F.when(F.col("account_class") == "Asset", F.lit(1))
        .when(F.col("account_class").isin("Liability", "Equity"), F.lit(-1))
        .otherwise(F.lit(None))
        .cast("int")
    )
    return joined.select(
        "source_relation",
        "account_id",
        "account_number",
        "account_name",
        "fully_qualified_name",
        "account_type",
        "account_sub_type",
        "account_class",
        fs.alias("financial_statement_helper"),
        side.alias("transaction_type"),
        mult.alias("multiplier"),
        "balance",
        (F.col("balance") * mult).cast(MONEY).alias("adjusted_balance"),
        "is_sub_account",
        "is_active",
        "currency_id",
        F.when(is_sub, F.col("_p_number")).otherwise(F.col("account_number")).alias("parent_account_number"),
        F.when(is_sub, F.col("_p_name")).otherwise(F.col("fully_qualified_name")).alias("parent_account_name"),
    )


def item_parent_accounts(items: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Live items with their own accounts and their live parent's income and expense accounts.

    The item list grows with the business, so the parent lookup goes through
    the size-checked dimension join.
    """
    parents = items.select(
        F.col("source_relation").alias("_p_company"),
        F.col("item_id").alias("_p_id"),
        F.col("income_account_id").alias("parent_income_account_id"),
        F.col("expense_account_id").alias("parent_expense_account_id"),
    )
    joined = dimension_join(items, parents, ["source_relation", "parent_item_id"], ["_p_company", "_p_id"], "left",
                            salt_by=["source_relation", "item_id"], settings=settings)
    return joined.select(
        "source_relation",
        "item_id",
        F.col("type").alias("item_type"),
        "parent_item_id",
        "income_account_id",
        "expense_account_id",
        "asset_account_id",
        "parent_income_account_id",
        "parent_expense_account_id",
    )


def control_accounts(accounts: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Receivable and payable accounts per company and currency, undeposited funds per company.

    Candidates are active accounts that are not sub-accounts.  When several
    compete for a role the lowest id (as a number) wins and
    ``candidate_count`` reports the ambiguity.
    """
    cand = accounts.where(F.col("active").eqNullSafe(True) & F.col("sub_account").eqNullSafe(False))
    roles = cand.select(
        F.when(F.col("account_type") == settings.receivable_account_type, F.lit("AR"))
        .when(F.col("account_type") == settings.payable_account_type, F.lit("AP"))
        .alias("_role_a"),
        F.when(F.col("account_sub_type") == settings.undeposited_funds_sub_type, F.lit("UF")).alias("_role_u"),
        "source_relation",
        "currency_id",
        "account_id",
    )
    by_currency = roles.where(F.col("_role_a").isNotNull()).select(
        F.col("_role_a").alias("role"), "source_relation", "currency_id", "account_id"
    )
    by_company = roles.where(F.col("_role_u").isNotNull()).select(
        F.col("_role_u").alias("role"), "source_relation", F.lit(None).cast("string").alias("currency_id"), "account_id"
    )
    both = by_currency.unionByName(by_company)
    return both.groupBy("role", "source_relation", "currency_id").agg(
        F.min_by(F.col("account_id"), numeric_order(F.col("account_id"))).alias("account_id"),
        F.count(F.lit(1)).alias("candidate_count"),
    )


def numeric_order(id_col: F.Column) -> F.Column:
    """Sort key that orders id text as numbers; non-numeric ids sort last."""
    num = id_col.try_cast("decimal(38,0)")
    return F.struct(num.isNull(), num, id_col)


def control_lookup(control: DataFrame, role: str) -> DataFrame:
    """(source_relation, currency_id, account_id) of one role, for broadcast joins."""
    return control.where(F.col("role") == role).select(
        F.col("source_relation").alias("_c_company"),
        F.col("currency_id").alias("_c_currency"),
        F.col("account_id").alias(f"_{role.lower()}_account_id"),
    )


def first_ordinal(account_class: F.Column) -> F.Column:
    chain = None
    for cls, o in ORDINAL_BY_CLASS.items():
        chain = F.when(account_class == cls, F.lit(o)) if chain is None else chain.when(account_class == cls, F.lit(o))
    return chain.otherwise(F.lit(None)).cast("int")


def _lowest_account(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.min_by(F.col("account_id"), numeric_order(F.col("account_id"))).alias(alias))


def tax_accounts(
    accounts: DataFrame,
    tax_rates: DataFrame | None = None,
    tax_agencies: DataFrame | None = None,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Liability account that receives each tax line's amount.

    With rates and agencies: keyed by (source_relation, tax_rate_id); the
    active liability account named "<agency display name> Payable", else the
    sales-tax account, else the global-tax account of the company; an unknown
    rate or agency gives no row (so the leg's account is NULL).  Without them:
    keyed by company, the sales-tax account, else the global-tax account.
    Fallback accounts are matched by exact name and must be active; several
    matches resolve to the lowest id.
    """
    active = accounts.where(F.col("active").eqNullSafe(True))
    sales = _lowest_account(active.where(F.col("name") == settings.sales_tax_account_name), ["source_relation"],
                            "_sales_tax")
    glob = _lowest_account(active.where(F.col("name") == settings.global_tax_account_name), ["source_relation"],
                           "_global_tax")
    if tax_rates is None or tax_agencies is None:
        both = sales.join(glob, "source_relation", "full_outer")
        return both.select("source_relation", F.coalesce("_sales_tax", "_global_tax").alias("tax_account_id"))
    liability = _lowest_account(active.where(F.col("classification") == "Liability"), ["source_relation", "name"],
                                "_agency_tax")
    agencies = tax_agencies.select(
        "source_relation", "tax_agency_id", F.concat(F.col("display_name"), F.lit(" Payable")).alias("name")
    )
    agency_accounts = (
        agencies.join(liability, ["source_relation", "name"], "left")
        .join(sales, "source_relation", "left")
        .join(glob, "source_relation", "left")
        .select("source_relation", "tax_agency_id",
                F.coalesce("_agency_tax", "_sales_tax", "_global_tax").alias("tax_account_id"))
    )
    rates = tax_rates.select("source_relation", "tax_rate_id", "tax_agency_id")
    return rates.join(agency_accounts, ["source_relation", "tax_agency_id"], "inner").select(
        "source_relation", "tax_rate_id", "tax_account_id"
    )


def bundle_income_accounts(
    bundle_items: DataFrame, items: DataFrame, accounts: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every bundle (company, bundle) with its income account, from member items that sell products.

    Members whose income account has the product-income sub-type contribute
    their parent item's income account, else that account; when members
    disagree the lowest account id is taken.  A bundle without such members
    has no account, but its lines still count as sold bundles.
    """
    income = accounts.where(F.col("account_sub_type") == settings.product_income_sub_type).select(
        "source_relation", F.col("account_id").alias("income_account_id")
    )
    pa = item_parent_accounts(items, settings).select(
        "source_relation", "item_id", "income_account_id", "parent_income_account_id"
    )
    selling = pa.join(income, ["source_relation", "income_account_id"], "inner")
    members = bundle_items.select("source_relation", "bundle_id", "item_id").join(
        selling, ["source_relation", "item_id"], "inner"
    )
    members = members.withColumn("account_id", F.coalesce("parent_income_account_id", "income_account_id"))
    lowest = _lowest_account(members, ["source_relation", "bundle_id"], "bundle_account_id")
    bundles = bundle_items.where(F.col("bundle_id").isNotNull()).select("source_relation", "bundle_id").distinct()
    return bundles.join(lowest, ["source_relation", "bundle_id"], "left")

"""Build raw tables from a few hand-written rows (all values made up for tests)."""

from ledgerloom.plans.build import LedgerBuild
from ledgerloom.sources.schemas import OPTIONAL_TABLES, RAW_SCHEMAS, RAW_TABLES
from ledgerloom.sources.staging import conform, stage_all



def raw_frame(spark, table, rows):
    import datetime as dt

    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    data = []
    for r in rows:
        full = {n: None for n in names}
        full["_synced"] = dt.datetime(2026, 1, 1)
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return conform(spark.createDataFrame(data, schema), table)


def build(spark, tables, settings=None):
    """LedgerBuild over the given {table: rows}; tables not given are empty."""
    raw = {t: raw_frame(spark, t, tables.get(t, [])) for t in (*RAW_TABLES, *OPTIONAL_TABLES)}
    if settings is None:
        return LedgerBuild(stage_all(raw))
    return LedgerBuild(stage_all(raw), settings)


def account(id, type_, company="c1", currency="USD", classification=None, sub=False, active=True, parent=None,
            number=None, name=None, sub_type=None, deleted=None):
    return {
        "id": id, "source_relation": company, "name": name or f"acct {id}", "fully_qualified_name": name or f"acct {id}",
        "account_number": number, "account_type": type_, "account_sub_type": sub_type,
        "classification": classification, "currency_id": currency, "parent_account_id": parent,
        "sub_account": sub, "active": active, "balance": 0.0, "_deleted": deleted,
    }

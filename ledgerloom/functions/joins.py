"""Joins of large fact tables with dimensions.

Fact tables carry hot keys: one item sits on a tenth of all invoice lines, a
few customers take a large share of one company's invoices, and every
invoice line posts to one receivable account.  A plain shuffle join sends
every row of a hot key to one task.  Dimensions are therefore broadcast, but
only after their row count has been checked against a limit; above the limit
the join falls back to a shuffle join with deterministic salting, which
spreads each key of the fact side over ``salt_buckets`` tasks and copies the
matching dimension rows to each of them.  The salt is a hash of columns of
the fact row, so a retried task reproduces exactly the same placement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_SETTINGS, LedgerSettings


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str] | None = None,
    how: str = "left",
    *,
    salt_by: Sequence[str] | None = None,
    settings: LedgerSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Equi-join ``fact`` with a dimension on plain (not null-safe) key equality.

    ``dim_keys`` defaults to ``fact_keys``.  Dimension key columns are dropped
    from the result, so the fact's key columns survive unchanged.  ``salt_by``
    names fact columns that identify a row (used only on the salted path); by
    default every fact key plus all fact columns are hashed.
    """
    dim_keys = list(dim_keys or fact_keys)
    fact_keys = list(fact_keys)
    renamed = dim.select(
        *[F.col(k).alias(f"_dk{i}") for i, k in enumerate(dim_keys)],
        *[F.col(c) for c in dim.columns if c not in dim_keys],
    )
    cond = [fact[f] == renamed[f"_dk{i}"] for i, f in enumerate(fact_keys)]
    drop = [f"_dk{i}" for i in range(len(dim_keys))]
    if dim_fits_broadcast(dim, settings):
        return fact.join(F.broadcast(renamed), cond, how).drop(*drop)

    buckets = settings.salt_buckets
    salt_cols = list(salt_by) if salt_by else fact.columns
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    salted_dim = renamed.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))))
    cond = [salted_fact[f] == salted_dim[f"_dk{i}"] for i, f in enumerate(fact_keys)]
    cond.append(salted_fact["_salt"] == salted_dim["_salt"])
    return salted_fact.join(salted_dim, cond, how).drop(*drop).drop(salted_fact["_salt"]).drop(salted_dim["_salt"])


_FITS: dict[tuple, bool] = {}


def dim_fits_broadcast(dim: DataFrame, settings: LedgerSettings = DEFAULT_SETTINGS) -> bool:
    """True when the dimension's row count is within the broadcast limit.

    Counting runs one small job; the limit bounds the memory every executor
    spends on the broadcast copy.  The answer is remembered per plan and set
    of input files, so building several reports over the same tables counts
    each dimension once.
    """
    limit = settings.broadcast_row_limit
    if limit <= 0:
        return False
    key = (dim.semanticHash(), tuple(sorted(dim.inputFiles())), limit)
    if key not in _FITS:
        _FITS[key] = dim.limit(limit + 1).count() <= limit
    return _FITS[key]

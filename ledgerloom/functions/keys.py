"""Identifier helpers: id casts and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL field when a surrogate key is hashed; it must
# stay exactly this value so keys agree with ledgers built by earlier tools.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """md5 of the fields as text joined by '-', a NULL written as ``SURROGATE_NULL``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

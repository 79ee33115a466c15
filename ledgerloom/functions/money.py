"""Exact money arithmetic.

Money is ``decimal(19,4)``, exchange rates ``decimal(18,8)`` and amounts in
the home currency ``decimal(26,8)``.  Decimal sums do not depend on the
order in which partitions are combined, so results are identical for any
partition count.  After every aggregate the value is cast back to its type:
Spark widens decimal sums, and a later subtraction of two widened values
could otherwise lose a digit of scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
RATE = DecimalType(18, 8)
CONVERTED = DecimalType(26, 8)
QUANTITY = DecimalType(19, 4)



def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def converted(c: Column | str) -> Column:
    return _col(c).cast(CONVERTED)


def convert(amount: Column | str, rate: Column | str) -> Column:
    """``amount x rate`` with a missing rate taken as 1, rounded half up to 8 places."""
    return (_col(amount).cast(MONEY) * F.coalesce(_col(rate).cast(RATE), F.lit(1).cast(RATE))).cast(
        CONVERTED
    )


def convert_implied(amount: Column | str, total: Column | str, home_total: Column | str) -> Column:
    """``amount x home_total / total``, rounded to 8 places; the amount itself if that is missing.

    The operands are narrowed first: a quotient of wider decimals would keep
    only 6 places, which is what amounts of 10^12 and more get.
    """
    narrow = [_col(c).try_cast(DecimalType(16, 4)) for c in (amount, total, home_total)]
    wide = [_col(c).cast(MONEY) for c in (amount, total, home_total)]
    quotients = [F.try_divide(a * h, t).cast(CONVERTED) for a, t, h in (narrow, wide)]
    return F.coalesce(*quotients, _col(amount).cast(CONVERTED))


def convert_with_home(
    amount: Column | str, rate: Column | str, currency: Column | str, home_currency: str | None
) -> Column:
    """Posting conversion: a document in the home currency keeps its amount."""
    plain = convert(amount, rate)
    if home_currency is None:
        return plain
    return F.when(_col(currency) == F.lit(home_currency), _col(amount).cast(CONVERTED)).otherwise(plain)


def sum_money(c: Column | str) -> Column:
    return F.sum(_col(c)).cast(MONEY)


def sum_converted(c: Column | str) -> Column:
    return F.sum(_col(c)).cast(CONVERTED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

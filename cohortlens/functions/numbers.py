"""Numeric rules: whole-unit balances, fractions and rounded percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_whole(amount: Column | str) -> Column:
    """Round a decimal balance to a whole unit, halves away from zero.

    Balances are rounded per row *before* any sum, so a sum of rounded values
    is what every report carries.  Decimal ``round`` in Spark is HALF_UP.
    """
    return F.round(_as_col(amount), 0).cast("bigint")


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double"))


def percent(num: Column | str, den: Column | str, digits: int = 3) -> Column:
    """``100 * num / den`` rounded half to even to ``digits`` decimals.

    The product comes first, so 23 of 320 are exactly 7.1875, a tie that goes
    to 7.188.  The rounding is done on the scaled double with ``rint``, which
    gives the same answer as rounding a float64 array in NumPy; Spark's
    ``round`` and ``bround`` work on the decimal expansion and disagree on
    many ties.
    """
    scale = float(10 ** digits)
    hundredfold = _as_col(num).cast("double") * F.lit(100.0)
    return F.rint(ratio(hundredfold, den) * F.lit(scale)) / F.lit(scale)

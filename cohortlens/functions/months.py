"""Month and quarter expressions.

Months arrive as text: ``MMYYYY`` or, without the leading zero, ``MYYYY``.
The last four characters are the year and the rest is the month.  A month is
represented as the date of its first day; a quarter is keyed by the first day
of its *last* month, so the second quarter of 2020 is ``2020-06-01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month(text: Column | str) -> Column:
    """Parse month text to the first day of that month, or NULL.

    The text parses when it is exactly 5 or 6 ASCII digits (no trimming) and
    the part before the last four digits is a month from 1 to 12.  Anything
    else, including ``' 072021'``, ``'2021-07'`` and ``'132021'``, is NULL.
    """
    s = _as_col(text)
    n = F.length(s)
    all_digits = F.translate(s, "0123456789", "") == F.lit("")
    month = F.left(s, n - F.lit(4)).try_cast("int")
    year = F.right(s, F.lit(4)).try_cast("int")
    ok = (n >= 5) & (n <= 6) & all_digits & (month >= 1) & (month <= 12) & (year >= 1)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def month_index(d: Column | str) -> Column:
    """Months since year 0 for a date: ``year * 12 + month - 1``."""
    d = _as_col(d)
    return F.year(d) * 12 + F.month(d) - 1


def months_between_dates(end: Column | str, start: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end`` (may be negative)."""
    return month_index(end) - month_index(start)


def quarter_key(d: Column | str) -> Column:
    """First day of the last month of the date's quarter."""
    d = _as_col(d)
    return F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1))


def quarters_between(end: Column | str, start: Column | str) -> Column:
    """Quarter boundaries crossed from ``start`` to ``end``.

    This is not the month age divided by three: March to April is one month
    but one quarter.
    """
    end, start = _as_col(end), _as_col(start)
    return (F.year(end) * 4 + F.quarter(end)) - (F.year(start) * 4 + F.quarter(start))


def quarter_label(d: Column | str) -> Column:
    """``'2020Q4'`` style label of a date's quarter."""
    d = _as_col(d)
    return F.format_string("%04dQ%d", F.year(d), F.quarter(d))

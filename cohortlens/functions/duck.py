"""DuckDB text for the month and quarter rules, used by the reference SQL.

Several operators carry an independent DuckDB statement of what they
compute, which the tests run over the same Parquet tables.  These helpers
write the shared month rules once so those statements stay readable.
"""

from __future__ import annotations


def month_sql(c: str) -> str:
    """DuckDB expression for :func:`cohortlens.functions.months.parse_month`."""
    m = f"TRY_CAST(left({c}, length({c}) - 4) AS INTEGER)"
    y = f"TRY_CAST(right({c}, 4) AS INTEGER)"
    return (f"(CASE WHEN length({c}) IN (5, 6) AND regexp_full_match({c}, '[0-9]+') "
            f"AND {m} BETWEEN 1 AND 12 AND {y} >= 1 THEN make_date({y}, {m}, 1) END)")


def quarter_sql(d: str) -> str:
    """First day of the last month of ``d``'s quarter."""
    return f"make_date(year({d}), quarter({d}) * 3, 1)"


def month_diff_sql(end: str, start: str) -> str:
    """Whole months from ``start`` to ``end`` as an INTEGER."""
    return (f"CAST((year({end}) * 12 + month({end})) - "
            f"(year({start}) * 12 + month({start})) AS INTEGER)")


def quarter_diff_sql(end: str, start: str) -> str:
    """Quarter boundaries crossed from ``start`` to ``end`` as an INTEGER."""
    return (f"CAST((year({end}) * 4 + quarter({end})) - "
            f"(year({start}) * 4 + quarter({start})) AS INTEGER)")


def whole_sql(c: str) -> str:
    """Decimal rounded to a whole unit, halves away from zero, as BIGINT."""
    return f"CAST(round({c}, 0) AS BIGINT)"


def percent_sql(num: str, den: str) -> str:
    """``100 * num / den`` rounded half to even to three decimals."""
    return (f"(CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN "
            f"round_even(100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 1000.0, 0) / 1000.0 END)")


def ratio_sql(num: str, den: str) -> str:
    """``num / den`` as a double, NULL for a zero denominator."""
    return (f"(CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN "
            f"CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)")


def label_sql(d: str) -> str:
    """``'2020Q4'`` label of ``d``'s quarter."""
    return f"printf('%04dQ%d', year({d}), quarter({d}))"

"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""

from cohortlens.functions.months import (
    month_index,
    months_between_dates,
    parse_month,
    quarter_key,
    quarter_label,
    quarters_between,
)
from cohortlens.functions.numbers import percent, ratio, round_whole

__all__ = [
    "month_index",
    "months_between_dates",
    "parse_month",
    "quarter_key",
    "quarter_label",
    "quarters_between",
    "percent",
    "ratio",
    "round_whole",
]

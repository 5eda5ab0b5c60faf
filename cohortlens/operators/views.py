"""Chart-ready selections of the published reports.

Each function shapes one report the way a chart or picker consumes it:
a slice at one age, a series of (x, y) points per cohort, a long table per
window length, or a positioned list.  Series tables are grouped per cohort,
and a cohort's series holds one point per reportable age, so no group grows
with the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.counts import COUNTS_BY_QUARTER_SQL
from cohortlens.operators.curves import ANNUAL_CURVES_SQL, MILESTONES, QUARTERLY_CURVES_SQL, RECENT_CURVES_SQL
from cohortlens.operators.trailing import TRAILING_RATES_SQL

DEFAULT_METRIC = "age_repurch_rate"
METRICS = ("age_repurch_rate", "age_repurch_orig_upb_at_terminal_rate", "age_repurch_upb_rate")


def rates_at_age(annual: DataFrame, age: int = 3) -> DataFrame:
    """Per origination year: cumulative percent at ``age`` and remainder to ultimate."""
    return annual.where(F.col("loan_age") == F.lit(int(age))).select(
        "orig_year", "age_repurch_rate", "age_ult_diff")


def metric_column(metric: str) -> str:
    """The annual-curve column for a metric name; unknown names mean the balance rate."""
    return metric if metric in METRICS[:2] else "age_repurch_upb_rate"


def _series(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    point = F.struct(F.col(x).cast("int").alias("x"), F.col(y).cast("double").alias("y"))
    return df.groupBy(key).agg(F.sort_array(F.collect_list(point)).alias("points"))


def annual_series(annual: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """One age-ordered (x = age, y = metric) series per origination year."""
    return _series(annual, "orig_year", "loan_age", metric_column(metric))


def quarterly_series(recent: DataFrame) -> DataFrame:
    """One series of cumulative count rate by quarter age per recent cohort."""
    return _series(recent, "orig_quarter", "loan_age_qtr", "cum_repurchase_rate")


def trailing_series(trailing: DataFrame, windows: Sequence[int] = (8, 10, 12)) -> DataFrame:
    """The trailing-rate table unpivoted to one row per quarter and window (NULLs kept)."""
    return trailing.unpivot(
        ["repurchase_quarter"], [f"qtr{n}" for n in windows], "series", "rate")


def count_series(counts: DataFrame) -> DataFrame:
    """Quarter counts with their 1-based position (one row per calendar quarter)."""
    w = Window.orderBy("repurchase_quarter")
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def milestone_rates_wide(annual: DataFrame, milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """Per origination year: cumulative percent at each milestone age, side by side."""
    cells = [F.max(F.when(F.col("loan_age") == m, F.col("age_repurch_rate"))).alias(f"m{m}") for m in milestones]
    return annual.groupBy("orig_year").agg(*cells, F.max("ult_repurch_rate").alias("ult_repurch_rate"))


def cohort_rank_at_age(curves: DataFrame, k: int = 4) -> DataFrame:
    """Rank origination quarters by cumulative count rate reached by quarter age ``k``.

    A cohort's rate is read at its largest quarter age not above ``k``;
    cohorts without such a row are left out.  Ranked by rate descending
    (NULL last), then quarter.
    """
    reached = (
        curves.where(F.col("loan_age_qtr") <= F.lit(int(k)))
        .groupBy("orig_quarter")
        .agg(F.max_by("cum_repurchase_rate", "loan_age_qtr").alias("rate"))
    )
    w = Window.orderBy(F.desc_nulls_last("rate"), F.asc("orig_quarter"))
    return reached.withColumn("rank", F.row_number().over(w).cast("int"))


# Reference statement of rates_at_age with its default age 3.
RATES_AT_AGE_SQL = f"SELECT orig_year, age_repurch_rate, age_ult_diff FROM ({ANNUAL_CURVES_SQL}) WHERE loan_age = 3"

# Reference statement of annual_series with its default metric.
ANNUAL_SERIES_SQL = f"""
SELECT orig_year, list({{'x': loan_age, 'y': age_repurch_rate}} ORDER BY loan_age) AS points
FROM ({ANNUAL_CURVES_SQL}) GROUP BY orig_year"""

# Reference statement of quarterly_series.
QUARTERLY_SERIES_SQL = f"""
SELECT orig_quarter, list({{'x': loan_age_qtr, 'y': cum_repurchase_rate}} ORDER BY loan_age_qtr) AS points
FROM ({RECENT_CURVES_SQL}) GROUP BY orig_quarter"""

# Reference statement of trailing_series.
TRAILING_SERIES_SQL = f"""
SELECT repurchase_quarter, series, rate FROM ({TRAILING_RATES_SQL}) t,
LATERAL (SELECT 'qtr8' AS series, t.qtr8 AS rate UNION ALL SELECT 'qtr10', t.qtr10 UNION ALL SELECT 'qtr12', t.qtr12)"""

# Reference statement of count_series.
COUNT_SERIES_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY repurchase_quarter) AS INTEGER) AS position
FROM ({COUNTS_BY_QUARTER_SQL})"""

# Reference statement of milestone_rates_wide.
MILESTONE_RATES_WIDE_SQL = f"""
SELECT orig_year,
  {', '.join(f"max(CASE WHEN loan_age = {m} THEN age_repurch_rate END) AS m{m}" for m in MILESTONES)},
  max(ult_repurch_rate) AS ult_repurch_rate
FROM ({ANNUAL_CURVES_SQL}) GROUP BY orig_year"""

# Reference statement of cohort_rank_at_age with its default k = 4.
COHORT_RANK_AT_AGE_SQL = f"""
SELECT orig_quarter, rate,
  CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, orig_quarter) AS INTEGER) AS rank
FROM (SELECT orig_quarter, arg_max(cum_repurchase_rate, loan_age_qtr) AS rate
      FROM ({QUARTERLY_CURVES_SQL}) WHERE loan_age_qtr <= 4 GROUP BY orig_quarter)"""

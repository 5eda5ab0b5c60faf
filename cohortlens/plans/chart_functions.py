"""Chart queries for SQL users: reports as views, choices as parameters of table functions.

After :func:`register_charts` a SQL user writes ``SELECT * FROM rates_at_age(12)``
or ``SELECT * FROM seller_history('some seller')``.  Views and functions are
temporary, and only the reports that a query names are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import views
from cohortlens.operators.sellers import seller_list

#: Parameters, result columns and query of every table function.
TABLE_FUNCTIONS = {
    "rates_at_age": (
        "age INT DEFAULT 3", "orig_year INT, age_repurch_rate DOUBLE, age_ult_diff DOUBLE",
        "SELECT orig_year, age_repurch_rate, age_ult_diff FROM annual_curves WHERE loan_age = rates_at_age.age"),
    "annual_series": (
        f"metric STRING DEFAULT '{views.DEFAULT_METRIC}'", "orig_year INT, points ARRAY<STRUCT<x: INT, y: DOUBLE>>",
        "SELECT orig_year, points FROM annual_metric_series WHERE name = annual_series.metric"),
    "seller_history": (
        "chosen STRING", "repurchase_quarter DATE, loan_count BIGINT",
        "SELECT repurchase_quarter, loan_count FROM counts_by_quarter_seller WHERE seller = seller_history.chosen"),
}


def register_charts(spark: SparkSession, annual: DataFrame, recent: DataFrame, trailing: DataFrame, counts: DataFrame,
                    seller_counts: DataFrame) -> None:
    """Register the five published reports, the series drawn from them, and the table functions."""
    metrics = [views.annual_series(annual, metric).selectExpr("orig_year", f"'{metric}' AS name", "points")
               for metric in views.METRICS]
    for name, report in {
        "annual_curves": annual, "recent_curves": recent, "trailing_rates": trailing, "counts_by_quarter": counts,
        "counts_by_quarter_seller": seller_counts, "quarterly_series": views.quarterly_series(recent),
        "trailing_series": views.trailing_series(trailing), "count_series": views.count_series(counts),
        "seller_list": seller_list(seller_counts),
        "annual_metric_series": metrics[0].unionByName(metrics[1]).unionByName(metrics[2]),
    }.items():
        report.createOrReplaceTempView(name)
    for name, (parameters, columns, query) in TABLE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE({columns}) RETURN {query}")

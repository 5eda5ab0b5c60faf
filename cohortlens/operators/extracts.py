"""The two panel extracts every report is built from, and their rollups.

* The **event extract** (:func:`repurchase_events`, or :func:`event_extract`
  for any zero-balance code) aggregates the terminal rows of the panel per
  seller, origination month and event month.
* The **origination extract** (:func:`originations`) counts each loan's
  earliest reported row or rows per origination month; it is the denominator
  of every rate.

Both read only the columns they need, so a Parquet scan of the 108-column
panel reads a handful of columns, and the event filter is pushed into the
scan.  The only panel-sized shuffle is the one by ``loan_id`` that finds each
loan's earliest rows; Spark limits rows per loan before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    months_between_dates,
    parse_month,
    quarter_key,
    quarters_between,
    round_whole,
)
from cohortlens.functions.duck import month_diff_sql, month_sql, quarter_diff_sql, quarter_sql, whole_sql

REPURCHASE_CODE = "06"


def event_extract(panel: DataFrame, code: str = REPURCHASE_CODE) -> DataFrame:
    """Per (seller, origination month, event month): count and balances.

    Rows whose ``zero_bal_code`` equals ``code`` exactly are events; repeated
    rows each count.  Balances are rounded per row to whole units before the
    sums, and a sum over only NULLs stays NULL.  NULL keys group together.
    Ages and quarters are functions of the group key, so they are derived
    after the aggregation, on far fewer rows.
    """
    rows = (
        panel.where(F.col("zero_bal_code") == F.lit(code))
        .select(
            "seller",
            parse_month("orig_date").alias("orig_dated"),
            parse_month("act_period").alias("event_period"),
            round_whole("last_upb").alias("terminal_upb"),
            round_whole("orig_upb").alias("orig_upb_at_terminal"),
        )
    )
    grouped = rows.groupBy("seller", "orig_dated", "event_period").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("terminal_upb").alias("terminal_upb"),
        F.sum("orig_upb_at_terminal").alias("orig_upb_at_terminal"),
    )
    return grouped.select(
        F.year("orig_dated").alias("orig_year"),
        "seller",
        "orig_dated",
        "event_period",
        months_between_dates("event_period", "orig_dated").alias("loan_age"),
        quarter_key("orig_dated").alias("orig_quarter"),
        quarter_key("event_period").alias("event_quarter"),
        quarters_between("event_period", "orig_dated").alias("loan_age_qtr"),
        "loan_count",
        "terminal_upb",
        "orig_upb_at_terminal",
    )


def terminations_by_code(panel: DataFrame, code: str = "01") -> DataFrame:
    """The event extract for any zero-balance code, with the code as a column."""
    return event_extract(panel, code).select(F.lit(code).alias("zero_bal_code"), "*")


def repurchase_events(panel: DataFrame, code: str = REPURCHASE_CODE) -> DataFrame:
    """The repurchase extract: :func:`event_extract` for code ``'06'``."""
    return event_extract(panel, code).select(
        "orig_year", "seller", "orig_dated",
        F.col("event_period").alias("repurchase_period"),
        "loan_age", "orig_quarter",
        F.col("event_quarter").alias("repurchase_quarter"),
        "loan_age_qtr", "loan_count",
        F.col("terminal_upb").alias("repurchase_upb"),
        "orig_upb_at_terminal",
    )


def earliest_rows(panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every row at each loan's earliest parsed reporting month.

    Rows with a NULL ``loan_id`` or an unparseable month are dropped first.
    Ties and repeated rows all survive (``rank``, not ``row_number``), and
    months are ordered as dates, never as text.  Filtering ``rank == 1`` lets
    Spark insert a partial window-group limit, which trims each loan's rows
    map-side before the shuffle by ``loan_id``.
    """
    rows = (
        panel.where(F.col("loan_id").isNotNull())
        .select("loan_id", "orig_date", "purpose", "orig_upb", *extra,
                parse_month("act_period").alias("first_period"))
        .where(F.col("first_period").isNotNull())
    )
    by_loan = Window.partitionBy("loan_id").orderBy("first_period")
    return rows.withColumn("_rank", F.rank().over(by_loan)).where(F.col("_rank") == 1).drop("_rank")


def first_observations(panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each loan's earliest row or rows, with cohort keys and rounded balance.

    ``extra`` names further panel columns to carry along from the same row
    (the seller views use ``seller``).
    """
    first = earliest_rows(panel, extra).withColumn("orig_dated", parse_month("orig_date"))
    return first.select(
        "loan_id",
        F.year("orig_dated").alias("orig_year"),
        "orig_date",
        "purpose",
        "orig_dated",
        "first_period",
        quarter_key("orig_dated").alias("orig_quarter"),
        round_whole("orig_upb").alias("orig_upb"),
        *extra,
    )


def originations(panel: DataFrame) -> DataFrame:
    """Loan count and original balance per origination month.

    A loan with tied earliest rows counts once per row.  The group of loans
    whose origination month does not parse is kept, with NULL keys.
    """
    return (
        first_observations(panel)
        .groupBy("orig_year", "orig_dated", "orig_quarter")
        .agg(F.count(F.lit(1)).alias("orig_loan_count"), F.sum("orig_upb").alias("orig_upb"))
    )


def originations_by_quarter(origs: DataFrame) -> DataFrame:
    """Cohort sizes per origination quarter (NULL sums count as 0)."""
    return (
        origs.where(F.col("orig_quarter").isNotNull())
        .groupBy("orig_quarter")
        .agg(
            F.coalesce(F.sum("orig_loan_count"), F.lit(0)).cast("bigint").alias("orig_loan_count"),
            F.coalesce(F.sum("orig_upb"), F.lit(0)).cast("bigint").alias("orig_upb"),
        )
    )


def _event_sql(code: str, period: str, quarter: str, upb: str) -> str:
    return f"""
WITH rows_ AS (
  SELECT seller, {month_sql('orig_date')} AS orig_dated, {month_sql('act_period')} AS p,
         {whole_sql('last_upb')} AS lu, {whole_sql('orig_upb')} AS ou
  FROM loan_perf WHERE zero_bal_code = '{code}'
), g AS (
  SELECT seller, orig_dated, p, count(*) AS loan_count, sum(lu) AS lu, sum(ou) AS ou
  FROM rows_ GROUP BY seller, orig_dated, p
)
SELECT CAST(year(orig_dated) AS INTEGER) AS orig_year, seller, orig_dated, p AS {period},
       {month_diff_sql('p', 'orig_dated')} AS loan_age,
       {quarter_sql('orig_dated')} AS orig_quarter, {quarter_sql('p')} AS {quarter},
       {quarter_diff_sql('p', 'orig_dated')} AS loan_age_qtr,
       CAST(loan_count AS BIGINT) AS loan_count, CAST(lu AS BIGINT) AS {upb},
       CAST(ou AS BIGINT) AS orig_upb_at_terminal
FROM g"""


# Reference statement of repurchase_events for DuckDB over a loan_perf view.
REPURCHASE_EVENTS_SQL = _event_sql("06", "repurchase_period", "repurchase_quarter", "repurchase_upb")

# Reference statement of terminations_by_code with its default code '01'.
TERMINATIONS_BY_CODE_SQL = f"""
SELECT '01' AS zero_bal_code, * FROM ({_event_sql('01', 'event_period', 'event_quarter', 'terminal_upb')})"""

# Reference statement of first_observations.
FIRST_OBSERVATIONS_SQL = f"""
WITH rows_ AS (
  SELECT loan_id, orig_date, purpose, orig_upb, {month_sql('act_period')} AS first_period
  FROM loan_perf WHERE loan_id IS NOT NULL
), ok AS (SELECT * FROM rows_ WHERE first_period IS NOT NULL),
mins AS (SELECT loan_id, min(first_period) AS m FROM ok GROUP BY loan_id),
firsts AS (
  SELECT ok.*, {month_sql('ok.orig_date')} AS orig_dated
  FROM ok JOIN mins ON ok.loan_id = mins.loan_id AND ok.first_period = mins.m
)
SELECT loan_id, CAST(year(orig_dated) AS INTEGER) AS orig_year, orig_date, purpose, orig_dated,
       first_period, {quarter_sql('orig_dated')} AS orig_quarter, {whole_sql('orig_upb')} AS orig_upb
FROM firsts"""

# Reference statement of originations.
ORIGINATIONS_SQL = f"""
SELECT orig_year, orig_dated, orig_quarter, CAST(count(*) AS BIGINT) AS orig_loan_count,
       CAST(sum(orig_upb) AS BIGINT) AS orig_upb
FROM ({FIRST_OBSERVATIONS_SQL}) GROUP BY orig_year, orig_dated, orig_quarter"""

# Reference statement of originations_by_quarter.
ORIGINATIONS_BY_QUARTER_SQL = f"""
SELECT orig_quarter, CAST(coalesce(sum(orig_loan_count), 0) AS BIGINT) AS orig_loan_count,
       CAST(coalesce(sum(orig_upb), 0) AS BIGINT) AS orig_upb
FROM ({ORIGINATIONS_SQL}) WHERE orig_quarter IS NOT NULL GROUP BY orig_quarter"""

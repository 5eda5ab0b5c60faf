"""Quarterly and annual cumulative repurchase curves.

Quarterly curves (:func:`quarterly_curves`) are sparse: an age without
events has no row and a cohort without events is absent.  Annual curves
(:func:`annual_curves`) are laid on a dense grid of monthly ages
(:func:`cohort_age_grid`), with running totals carried over gaps
(:func:`cumulative_by_age`), and padded to fixed milestone ages.

All inputs here are extracts keyed by calendar periods, so the windows run
over small partitions (one cohort each) and cohort-size tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import percent, ratio
from cohortlens.functions.duck import percent_sql, ratio_sql
from cohortlens.operators.calendar import broadcast_calendar
from cohortlens.operators.extracts import ORIGINATIONS_SQL, REPURCHASE_EVENTS_SQL, originations_by_quarter

RECENT_SINCE = date(2020, 6, 1)
MILESTONES = (6, 12, 24, 36, 48, 54, 63, 72)
_MEASURES = ("loan_count", "repurchase_upb", "orig_upb_at_terminal")


def _running(partition: Sequence[str], order: str):
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def curves_from(facts: DataFrame, sizes: DataFrame, cohort: Sequence[str]) -> DataFrame:
    """Join event facts to cohort sizes and add periodic and cumulative rates.

    ``facts`` has ``cohort`` keys, ``repurchase_quarter``, ``loan_age_qtr`` and
    the three measures; ``sizes`` has ``cohort`` keys, ``orig_loan_count`` and
    ``orig_upb``.  Each cumulative rate divides the running integer total by
    the cohort denominator once (a zero denominator gives NULL).
    """
    joined = facts.join(sizes, list(cohort), "inner")
    w = _running(cohort, "loan_age_qtr")
    return joined.select(
        *cohort, "repurchase_quarter", "loan_age_qtr", *_MEASURES, "orig_loan_count", "orig_upb",
        ratio("loan_count", "orig_loan_count").alias("repurchase_rate"),
        ratio(F.sum("loan_count").over(w), "orig_loan_count").alias("cum_repurchase_rate"),
        ratio("repurchase_upb", "orig_upb").alias("repurchase_upb_rate"),
        ratio(F.sum("repurchase_upb").over(w), "orig_upb").alias("cum_repurchase_upb_rate"),
        ratio("orig_upb_at_terminal", "orig_upb").alias("orig_upb_at_terminal_rate"),
        ratio(F.sum("orig_upb_at_terminal").over(w), "orig_upb").alias("cum_orig_upb_at_terminal_rate"),
    )


def quarterly_curves(events: DataFrame, origs: DataFrame) -> DataFrame:
    """Per origination quarter and repurchase quarter: periodic and cumulative rates.

    The count divides by the cohort's loan count; both balances divide by the
    cohort's original balance.
    """
    facts = (
        events.where(F.col("orig_quarter").isNotNull() & F.col("repurchase_quarter").isNotNull())
        .groupBy("orig_quarter", "repurchase_quarter", "loan_age_qtr")
        .agg(*[_sum0(c) for c in _MEASURES])
    )
    sizes = broadcast_calendar(originations_by_quarter(origs))
    return curves_from(facts, sizes, ["orig_quarter"])


def recent_curves(curves: DataFrame, since: date = RECENT_SINCE) -> DataFrame:
    """Quarterly curves of cohorts on or after ``since`` (inclusive)."""
    return curves.where(F.col("orig_quarter") >= F.lit(since))


_CUMULATIVE = ("cum_count", "cum_upb", "cum_orig_upb_at_terminal")
_ULTIMATE = ("ult_repurchase_loan_count", "ult_repurchase_upb", "ult_orig_upb_at_terminal")
_POINT = "struct<age:int,pad:boolean>"


def year_age_frame(events: DataFrame, inclusive: bool = False,
                   milestones: Sequence[int] = ()) -> DataFrame:
    """The annual age grid with running totals, built from one aggregation.

    Events with an origination year are summed per (orig_year, loan_age),
    NULL ages included.  Windows over each year then give, on every fact row,
    the running totals over dated ages, the year's totals over all ages, the
    year's oldest age and the next fact age; one window over the whole fact
    table (one row per year and age, so bounded by the calendar) gives the
    overall oldest age.  Each fact row at a positive age then emits the grid
    ages from its own age up to the next fact age, carrying its totals
    forward; the year's first positive fact also emits the leading ages
    (totals NULL) and, when ``milestones`` are given, the milestone ages the
    grid does not reach (``_pad`` true).  The panel is scanned once and
    nothing is joined back to itself.

    Grid ages run from 1 to the smaller of the year's oldest age and the
    overall oldest age minus one (``inclusive``: the year's oldest age).
    """
    facts = (events.where(F.col("orig_year").isNotNull())
             .groupBy("orig_year", "loan_age").agg(*[_sum0(c) for c in _MEASURES]))
    by_year = Window.partitionBy("orig_year")
    ordered = by_year.orderBy(F.asc_nulls_first("loan_age"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.col("loan_age").isNotNull()
    framed = facts.select(
        "orig_year", "loan_age", *_MEASURES,
        *[F.sum(F.when(dated, F.col(m))).over(running).alias(c) for m, c in zip(_MEASURES, _CUMULATIVE)],
        *[F.sum(m).over(by_year).cast("bigint").alias(u) for m, u in zip(_MEASURES, _ULTIMATE)],
        F.max("loan_age").over(by_year).alias("loan_age_max"),
        F.min(F.when(F.col("loan_age") >= 1, F.col("loan_age"))).over(by_year).alias("_first"),
        F.lead("loan_age").over(ordered).alias("_next"),
    ).withColumn("_overall", F.max("loan_age").over(Window.partitionBy()))
    upper = F.col("loan_age_max") if inclusive else F.least(F.col("loan_age_max"), F.col("_overall") - 1)
    first = F.col("loan_age") == F.col("_first")
    start = F.when(first, F.lit(1)).otherwise(F.col("loan_age"))
    end = F.least(F.coalesce(F.col("_next") - 1, upper), upper)
    none = F.array().cast(f"array<{_POINT}>")
    ages = F.when((F.col("loan_age") >= 1) & (start <= end), F.transform(
        F.sequence(start, end), lambda x: F.struct(x.alias("age"), F.lit(False).alias("pad"))))
    pads = none
    if milestones:
        marks = F.array(*[F.lit(int(m)) for m in milestones])
        pads = F.when(first & (upper >= 1), F.transform(
            F.filter(marks, lambda m: m > upper), lambda m: F.struct(m.alias("age"), F.lit(True).alias("pad"))))
    points = F.concat(F.coalesce(ages, none), F.coalesce(pads, none))
    laid = framed.select("*", F.explode(points).alias("_g"))
    at_fact = ~F.col("_g.pad") & (F.col("_g.age") == F.col("loan_age"))
    carried = ~F.col("_g.pad") & (F.col("_g.age") >= F.col("loan_age"))
    return laid.select(
        "orig_year", F.col("_g.age").alias("loan_age"), "loan_age_max", F.col("_g.pad").alias("_pad"),
        *[F.when(at_fact, F.col(m)).alias(m) for m in _MEASURES],
        *[F.when(carried, F.col(c)).alias(c) for c in _CUMULATIVE],
        *_ULTIMATE,
    )


def cohort_age_grid(events: DataFrame, inclusive: bool = False) -> DataFrame:
    """One row per origination year and reportable monthly age.

    Ages run from 1 to the smaller of the year's oldest event age and the
    overall oldest event age minus one, so the overall oldest age gets no
    row; a year whose range is empty has no rows.  With ``inclusive`` each
    year's grid reaches its own oldest age.
    """
    return year_age_frame(events, inclusive).select("orig_year", "loan_age", "loan_age_max")


def cumulative_by_age(events: DataFrame, inclusive: bool = False) -> DataFrame:
    """Running totals laid on the age grid, carried forward over gaps.

    Totals accumulate over all fact ages (zero and negative included) before
    they are laid on the grid, and the last known total is carried forward
    along it, so ages before the first positive fact age stay NULL.  The
    per-age sums stay NULL in gaps.
    """
    return year_age_frame(events, inclusive).select(
        "orig_year", "loan_age", "loan_age_max", *_MEASURES, *_CUMULATIVE)


def cohort_ultimates(events: DataFrame, origs: DataFrame) -> DataFrame:
    """Per origination year: events over all ages beside origination totals."""
    ult = (
        events.where(F.col("orig_year").isNotNull())
        .groupBy("orig_year")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(u) for m, u in zip(_MEASURES, _ULTIMATE)])
    )
    sizes = (
        origs.where(F.col("orig_year").isNotNull())
        .groupBy("orig_year")
        .agg(_sum0("orig_loan_count"), _sum0("orig_upb"))
    )
    return ult.join(broadcast_calendar(sizes), "orig_year", "inner")


ANNUAL_COLUMNS = [
    "orig_year", "loan_age", "ult_repurchase_loan_count", "ult_repurchase_upb",
    "ult_orig_upb_at_terminal", "orig_loan_count", "orig_upb", "loan_age_max",
    "repurchase_upb", "orig_upb_at_terminal", "cum_count", "cum_upb",
    "cum_orig_upb_at_terminal", "ult_repurch_rate", "age_repurch_rate", "age_ult_diff",
    "ult_repurch_upb_rate", "age_repurch_upb_rate", "age_ult_upb_diff",
    "age_repurch_orig_upb_at_terminal_rate",
]


def annual_curves(events: DataFrame, origs: DataFrame,
                  milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """Cumulative and ultimate repurchase percents per origination year and age.

    The balance remainder subtracts a percent on the balance at repurchase
    from an ultimate on the original balance, as published; differences are
    not rounded again.  Each year present gets a row at every milestone age it
    lacks, NULL apart from its keys.  The grid, totals and padding come from
    :func:`year_age_frame` (one pass over the events); origination totals per
    year are a calendar-bounded broadcast.
    """
    sizes = (
        origs.where(F.col("orig_year").isNotNull())
        .groupBy("orig_year")
        .agg(_sum0("orig_loan_count"), _sum0("orig_upb"))
    )
    joined = year_age_frame(events, milestones=milestones).join(broadcast_calendar(sizes), "orig_year", "inner")
    rated = joined.select(
        "orig_year", "loan_age", "_pad", *_ULTIMATE, "orig_loan_count", "orig_upb", "loan_age_max",
        "repurchase_upb", "orig_upb_at_terminal", *_CUMULATIVE,
        percent("ult_repurchase_loan_count", "orig_loan_count").alias("ult_repurch_rate"),
        percent("cum_count", "orig_loan_count").alias("age_repurch_rate"),
        percent("ult_orig_upb_at_terminal", "orig_upb").alias("ult_repurch_upb_rate"),
        percent("cum_upb", "orig_upb").alias("age_repurch_upb_rate"),
        percent("cum_orig_upb_at_terminal", "orig_upb").alias("age_repurch_orig_upb_at_terminal_rate"),
    ).withColumns({
        "age_ult_diff": F.col("ult_repurch_rate") - F.col("age_repurch_rate"),
        "age_ult_upb_diff": F.col("ult_repurch_upb_rate") - F.col("age_repurch_upb_rate"),
    })
    keys = ("orig_year", "loan_age")
    return rated.select(*keys, *[
        F.when(~F.col("_pad"), F.col(c)).alias(c) for c in ANNUAL_COLUMNS if c not in keys])


# Reference statement of quarterly_curves.
QUARTERLY_CURVES_SQL = f"""
WITH ev AS ({REPURCHASE_EVENTS_SQL}), og AS ({ORIGINATIONS_SQL}),
facts AS (
  SELECT orig_quarter, repurchase_quarter, loan_age_qtr,
         CAST(coalesce(sum(loan_count), 0) AS BIGINT) AS loan_count,
         CAST(coalesce(sum(repurchase_upb), 0) AS BIGINT) AS repurchase_upb,
         CAST(coalesce(sum(orig_upb_at_terminal), 0) AS BIGINT) AS orig_upb_at_terminal
  FROM ev WHERE orig_quarter IS NOT NULL AND repurchase_quarter IS NOT NULL
  GROUP BY orig_quarter, repurchase_quarter, loan_age_qtr
), sizes AS (
  SELECT orig_quarter, CAST(coalesce(sum(orig_loan_count), 0) AS BIGINT) AS orig_loan_count,
         CAST(coalesce(sum(orig_upb), 0) AS BIGINT) AS orig_upb
  FROM og WHERE orig_quarter IS NOT NULL GROUP BY orig_quarter
), j AS (
  SELECT f.*, s.orig_loan_count, s.orig_upb,
    sum(loan_count) OVER w AS cc, sum(repurchase_upb) OVER w AS cu, sum(orig_upb_at_terminal) OVER w AS co
  FROM facts f JOIN sizes s USING (orig_quarter)
  WINDOW w AS (PARTITION BY orig_quarter ORDER BY loan_age_qtr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT orig_quarter, repurchase_quarter, loan_age_qtr, loan_count, repurchase_upb, orig_upb_at_terminal,
  orig_loan_count, orig_upb,
  {ratio_sql('loan_count', 'orig_loan_count')} AS repurchase_rate,
  {ratio_sql('cc', 'orig_loan_count')} AS cum_repurchase_rate,
  {ratio_sql('repurchase_upb', 'orig_upb')} AS repurchase_upb_rate,
  {ratio_sql('cu', 'orig_upb')} AS cum_repurchase_upb_rate,
  {ratio_sql('orig_upb_at_terminal', 'orig_upb')} AS orig_upb_at_terminal_rate,
  {ratio_sql('co', 'orig_upb')} AS cum_orig_upb_at_terminal_rate
FROM j"""

# Reference statement of recent_curves.
RECENT_CURVES_SQL = f"SELECT * FROM ({QUARTERLY_CURVES_SQL}) WHERE orig_quarter >= DATE '2020-06-01'"


def _grid_sql(inclusive: bool) -> str:
    upper = "m" if inclusive else "least(m, g - 1)"
    return f"""
WITH ev AS (SELECT * FROM ({REPURCHASE_EVENTS_SQL}) WHERE orig_year IS NOT NULL AND loan_age IS NOT NULL),
per AS (SELECT orig_year, max(loan_age) AS m FROM ev GROUP BY orig_year),
allmax AS (SELECT max(loan_age) AS g FROM ev)
SELECT orig_year, CAST(a.loan_age AS INTEGER) AS loan_age, m AS loan_age_max
FROM per, allmax, LATERAL (SELECT unnest(range(1, {upper} + 1)) AS loan_age) a
WHERE {upper} >= 1"""


# Reference statement of cohort_age_grid.
COHORT_AGE_GRID_SQL = _grid_sql(False)


def _cumulative_sql(inclusive: bool) -> str:
    return f"""
WITH grid AS ({_grid_sql(inclusive)}),
ev AS (SELECT * FROM ({REPURCHASE_EVENTS_SQL}) WHERE orig_year IS NOT NULL AND loan_age IS NOT NULL),
facts AS (
  SELECT orig_year, loan_age,
    CAST(coalesce(sum(loan_count), 0) AS BIGINT) AS loan_count,
    CAST(coalesce(sum(repurchase_upb), 0) AS BIGINT) AS repurchase_upb,
    CAST(coalesce(sum(orig_upb_at_terminal), 0) AS BIGINT) AS orig_upb_at_terminal
  FROM ev GROUP BY orig_year, loan_age
), cf AS (
  SELECT *, sum(loan_count) OVER w AS cc, sum(repurchase_upb) OVER w AS cu,
            sum(orig_upb_at_terminal) OVER w AS co
  FROM facts WINDOW w AS (PARTITION BY orig_year ORDER BY loan_age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), laid AS (
  SELECT g.orig_year, g.loan_age, g.loan_age_max, cf.loan_count, cf.repurchase_upb, cf.orig_upb_at_terminal,
         cf.cc, cf.cu, cf.co
  FROM grid g LEFT JOIN cf ON g.orig_year = cf.orig_year AND g.loan_age = cf.loan_age
)
SELECT orig_year, loan_age, loan_age_max, loan_count, repurchase_upb, orig_upb_at_terminal,
  CAST(last_value(cc IGNORE NULLS) OVER w AS BIGINT) AS cum_count,
  CAST(last_value(cu IGNORE NULLS) OVER w AS BIGINT) AS cum_upb,
  CAST(last_value(co IGNORE NULLS) OVER w AS BIGINT) AS cum_orig_upb_at_terminal
FROM laid WINDOW w AS (PARTITION BY orig_year ORDER BY loan_age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# Reference statement of cumulative_by_age.
CUMULATIVE_BY_AGE_SQL = _cumulative_sql(False)
# Reference statement of cumulative_by_age_inclusive.
CUMULATIVE_BY_AGE_INCLUSIVE_SQL = _cumulative_sql(True)

# Reference statement of cohort_ultimates.
COHORT_ULTIMATES_SQL = f"""
WITH ev AS ({REPURCHASE_EVENTS_SQL}), og AS ({ORIGINATIONS_SQL}),
u AS (
  SELECT orig_year, CAST(coalesce(sum(loan_count), 0) AS BIGINT) AS ult_repurchase_loan_count,
    CAST(coalesce(sum(repurchase_upb), 0) AS BIGINT) AS ult_repurchase_upb,
    CAST(coalesce(sum(orig_upb_at_terminal), 0) AS BIGINT) AS ult_orig_upb_at_terminal
  FROM ev WHERE orig_year IS NOT NULL GROUP BY orig_year
), s AS (
  SELECT orig_year, CAST(coalesce(sum(orig_loan_count), 0) AS BIGINT) AS orig_loan_count,
    CAST(coalesce(sum(orig_upb), 0) AS BIGINT) AS orig_upb
  FROM og WHERE orig_year IS NOT NULL GROUP BY orig_year
)
SELECT u.*, s.orig_loan_count, s.orig_upb FROM u JOIN s USING (orig_year)"""

# Reference statement of annual_curves.
ANNUAL_CURVES_SQL = f"""
WITH u AS ({COHORT_ULTIMATES_SQL}), c AS ({CUMULATIVE_BY_AGE_SQL}),
j AS (
  SELECT u.orig_year, c.loan_age, u.ult_repurchase_loan_count, u.ult_repurchase_upb,
    u.ult_orig_upb_at_terminal, u.orig_loan_count, u.orig_upb, c.loan_age_max, c.repurchase_upb,
    c.orig_upb_at_terminal, c.cum_count, c.cum_upb, c.cum_orig_upb_at_terminal
  FROM u JOIN c ON u.orig_year = c.orig_year
), r AS (
  SELECT *,
    {percent_sql('ult_repurchase_loan_count', 'orig_loan_count')} AS ult_repurch_rate,
    {percent_sql('cum_count', 'orig_loan_count')} AS age_repurch_rate,
    {percent_sql('ult_orig_upb_at_terminal', 'orig_upb')} AS ult_repurch_upb_rate,
    {percent_sql('cum_upb', 'orig_upb')} AS age_repurch_upb_rate,
    {percent_sql('cum_orig_upb_at_terminal', 'orig_upb')} AS age_repurch_orig_upb_at_terminal_rate
  FROM j
), full_ AS (
  SELECT orig_year, loan_age, ult_repurchase_loan_count, ult_repurchase_upb, ult_orig_upb_at_terminal,
    orig_loan_count, orig_upb, loan_age_max, repurchase_upb, orig_upb_at_terminal, cum_count, cum_upb,
    cum_orig_upb_at_terminal, ult_repurch_rate, age_repurch_rate,
    ult_repurch_rate - age_repurch_rate AS age_ult_diff, ult_repurch_upb_rate, age_repurch_upb_rate,
    ult_repurch_upb_rate - age_repurch_upb_rate AS age_ult_upb_diff, age_repurch_orig_upb_at_terminal_rate
  FROM r
), marks AS (
  SELECT y.orig_year, CAST(m.loan_age AS INTEGER) AS loan_age
  FROM (SELECT DISTINCT orig_year FROM full_) y,
       (SELECT unnest([6, 12, 24, 36, 48, 54, 63, 72]) AS loan_age) m
)
SELECT * FROM full_
UNION ALL BY NAME
SELECT marks.* FROM marks ANTI JOIN full_ ON marks.orig_year = full_.orig_year AND marks.loan_age = full_.loan_age"""

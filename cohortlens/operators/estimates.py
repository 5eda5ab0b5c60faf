"""Estimates: approximate distinct loans, approximate age quantiles, sampled curves.

These trade exactness for one pass and small, mergeable state:

* distinct loans per cohort use an HLL sketch (lgK = 14, about 0.8% relative
  standard error, exact while a sketch is still in its small-set mode);
  sketches merge across partitions, so there is no shuffle of loan ids;
* age quantiles use Spark's approximate percentile with a rank error of at
  most n / 10,000;
* sampled curves keep every row of a Bernoulli sample of loans, chosen by a
  seeded hash of the loan id, so a loan's events and origination stay
  together and the same seed gives the same sample on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import months_between_dates, parse_month, quarter_key
from cohortlens.operators.curves import quarterly_curves
from cohortlens.operators.extracts import REPURCHASE_CODE, originations, repurchase_events

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000


def approx_distinct_loans_by_cohort(panel: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per origination quarter (NULL kept): exact rows and estimated distinct loans."""
    rows = panel.select("loan_id", quarter_key(parse_month("orig_date")).alias("orig_quarter"))
    return rows.groupBy("orig_quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", lg_k)).cast("double").alias("loans_est"),
    )


def approx_event_age_quantiles(panel: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per origination year: repurchase rows and approximate median and p90 age."""
    rows = panel.where(F.col("zero_bal_code") == F.lit(REPURCHASE_CODE)).select(
        parse_month("orig_date").alias("o"), parse_month("act_period").alias("p"))
    ages = rows.select(F.year("o").alias("orig_year"), months_between_dates("p", "o").alias("loan_age")).where(
        F.col("orig_year").isNotNull() & F.col("loan_age").isNotNull())
    q = F.percentile_approx("loan_age", [0.5, 0.9], accuracy)
    return ages.groupBy("orig_year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "orig_year", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def sample_loans(panel: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """All rows of a Bernoulli sample of loans (each kept with probability ``fraction``)."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1.0:
        return panel
    unit = (F.xxhash64(F.col("loan_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return panel.where(unit < F.lit(fraction))


def sampled_cohort_rates(panel: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Quarterly cumulative repurchase rates estimated on a sample of loans.

    Rates are ratios of sampled events to sampled loans of the same cohort,
    so they estimate the full rates without scaling.
    """
    sample = sample_loans(panel, fraction, seed)
    curves = quarterly_curves(repurchase_events(sample), originations(sample))
    return curves.select(
        "orig_quarter", "repurchase_quarter", "loan_age_qtr",
        F.col("loan_count").alias("sampled_events"), F.col("orig_loan_count").alias("sampled_loans"),
        "repurchase_rate", "cum_repurchase_rate", "cum_repurchase_upb_rate",
        F.lit(float(fraction)).alias("sample_fraction"),
    )

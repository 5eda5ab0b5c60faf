"""Estimates stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from cohortlens.functions import parse_month, quarter_key
from cohortlens.operators import curves, estimates, extracts
from cohortlens.plans import tables


def test_distinct_loans_estimate(spark, odd):
    panel = tables.panel(spark, odd)
    est = estimates.approx_distinct_loans_by_cohort(panel)
    exact = panel.groupBy(quarter_key(parse_month("orig_date")).alias("orig_quarter")).agg(
        F.count(F.lit(1)).alias("rows_x"), F.count_distinct("loan_id").alias("exact"))
    rows = est.join(exact, est.orig_quarter.eqNullSafe(exact.orig_quarter)).collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.loans_est - r.exact) / r.exact for r in rows]
    assert all(r.rows == r.rows_x for r in rows)
    assert all(r.loans_est == r.exact for r in rows if r.exact < 100)
    assert max(errors) <= 0.10 and sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_age_quantiles_within_one_percent_of_positions(spark, odd):
    panel = tables.panel(spark, odd)
    got = {r.orig_year: r for r in estimates.approx_event_age_quantiles(panel).collect()}
    ages = (panel.where(F.col("zero_bal_code") == "06")
            .select(parse_month("orig_date").alias("o"), parse_month("act_period").alias("p"))
            .select(F.year("o").alias("y"), (F.year("p") * 12 + F.month("p") - F.year("o") * 12 - F.month("o")).alias("a"))
            .where(F.col("y").isNotNull() & F.col("a").isNotNull())
            .groupBy("y").agg(F.sort_array(F.collect_list("a")).alias("v")).collect())
    assert len(ages) == len(got) > 0
    for row in ages:
        values, n = row.v, len(row.v)
        assert got[row.y].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[row.y].p50), (0.9, got[row.y].p90)):
            exact = math.ceil(q * n)
            window = values[max(0, exact - 1 - slack):exact + slack]
            assert value in window


def test_full_sample_equals_full_curves(spark, sf001):
    panel = tables.panel(spark, sf001)
    full = curves.quarterly_curves(extracts.repurchase_events(panel), extracts.originations(panel))
    sampled = estimates.sampled_cohort_rates(panel, fraction=1.0)
    a = sorted((r.orig_quarter, r.repurchase_quarter, r.cum_repurchase_rate) for r in full.collect())
    b = sorted((r.orig_quarter, r.repurchase_quarter, r.cum_repurchase_rate) for r in sampled.collect())
    assert a == b


def test_sample_keeps_whole_loans(spark, sf001):
    panel = tables.panel(spark, sf001)
    half = estimates.sample_loans(panel, 0.5)
    kept = half.select("loan_id").distinct()
    assert 0 < kept.count() < panel.select("loan_id").distinct().count()
    assert panel.join(kept, "loan_id", "left_semi").count() == half.count()
    again = estimates.sample_loans(panel, 0.5)
    assert again.exceptAll(half).count() == 0 and half.exceptAll(again).count() == 0

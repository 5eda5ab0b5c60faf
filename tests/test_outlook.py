"""Expected repurchases on small invented extracts, with results worked out by hand."""

from datetime import date

import pytest

from cohortlens.operators import outlook
from cohortlens.plans import queries

Q1, Q2, Q3 = date(2020, 3, 1), date(2020, 6, 1), date(2020, 9, 1)
EVENTS = "seller string, orig_quarter date, repurchase_quarter date, loan_age_qtr int, loan_count bigint"


def test_projection_follows_older_cohorts(spark):
    panel = spark.createDataFrame([("092020",), ("132021",)], "act_period string")
    origs = spark.createDataFrame([(Q1, 10, 1), (Q2, 30, 1), (Q3, 40, 1), (None, 5, 1)],
                                  "orig_quarter date, orig_loan_count bigint, orig_upb bigint")
    events = spark.createDataFrame([("a", Q1, Q2, 1, 1), ("b", Q2, Q3, 1, 3), ("a", Q1, Q3, 2, 2), ("a", None, Q3, None, 9),
                                    ("a", date(2019, 3, 1), Q3, 6, 7)], EVENTS)
    got = {r.orig_quarter: tuple(r)[1:] for r in outlook.projected_cohort_repurchases(panel, events, origs).collect()}
    # Rates: 4 of 40 loans at age 1, 2 of 10 at age 2.
    assert got == {Q1: (10, 3, 2, 0.0, 0.3), Q2: (30, 3, 1, pytest.approx(6.0), pytest.approx(0.3)),
                   Q3: (40, 0, 0, pytest.approx(12.0), pytest.approx(0.3))}


def test_sellers_against_the_market(spark):
    firsts = spark.createDataFrame([("a", Q1)] * 2 + [("b", Q1)] * 1 + [(None, Q1)] + [("c", Q2)] * 2 + [("a", None)],
                                   "seller string, orig_quarter date")
    events = spark.createDataFrame([("a", Q1, Q2, 1, 1), (None, Q1, Q2, 1, 1), ("d", Q1, Q2, 1, 1)], EVENTS)
    got = {tuple(r) for r in outlook.seller_expected_repurchases(events, firsts).collect()}
    assert got == {("a", 2, 1, 1.5, 1 / 1.5), ("b", 1, 0, 0.75, 0.0), ("c", 2, 0, 0.0, None)}


def test_effect_keeps_the_curves_as_they_stand(spark, sf001):
    effect = queries.delivery_effect_on_curves(spark, sf001)
    before = effect.where("loan_count_before IS NOT NULL").select(
        "orig_quarter", "repurchase_quarter", "loan_count_before", "cum_repurchase_rate_before")
    curves = queries.quarterly_curves(spark, sf001).select(
        "orig_quarter", "repurchase_quarter", "loan_count", "cum_repurchase_rate")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, curves.collect()))

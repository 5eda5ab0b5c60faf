"""Values published with the original charts, recomputed from their inputs."""

from datetime import date

import pytest

from cohortlens.operators import curves

COHORT = date(2020, 6, 1)


def test_quarterly_curve_of_2020q2(spark):
    facts = spark.createDataFrame(
        [(COHORT, date(2020, 6, 1), 0, 7, 2884653, 0), (COHORT, date(2020, 9, 1), 1, 42, 10172000, 0),
         (COHORT, date(2020, 12, 1), 2, 86, 21614788, 0)],
        "orig_quarter date, repurchase_quarter date, loan_age_qtr int, loan_count bigint, "
        "repurchase_upb bigint, orig_upb_at_terminal bigint")
    sizes = spark.createDataFrame([(COHORT, 1280500, 358485676000)],
                                  "orig_quarter date, orig_loan_count bigint, orig_upb bigint")
    rows = sorted(curves.curves_from(facts, sizes, ["orig_quarter"]).collect(), key=lambda r: r.loan_age_qtr)
    assert [r.cum_repurchase_rate for r in rows] == pytest.approx(
        [5.466614603670441e-06, 3.826630222569308e-05, 0.00010542756735650136], rel=1e-12)
    assert [r.cum_repurchase_upb_rate for r in rows] == pytest.approx(
        [8.046773394650223e-06, 3.642168676217903e-05, 9.671639153582248e-05], rel=1e-12)


# Cohort sizes and events in 2022Q1, 2022Q2 and 2022Q3 as published (None: no row).
TRAILING_INPUT = [
    (date(2020, 6, 1), 1280500, 37, 20, 9),
    (date(2020, 9, 1), 1442406, 105, 52, 24),
    (date(2020, 12, 1), 1518952, 417, 204, 48),
    (date(2021, 3, 1), 1429146, 574, 526, 132),
    (date(2021, 6, 1), 1214409, 207, 767, 517),
    (date(2021, 9, 1), 1037972, 57, 358, 668),
    (date(2021, 12, 1), 969396, 25, 115, 505),
    (date(2022, 3, 1), 698900, 3, 15, 122),
    (date(2022, 6, 1), 503276, None, 3, 17),
    (date(2022, 9, 1), 239581, None, None, 5),
]

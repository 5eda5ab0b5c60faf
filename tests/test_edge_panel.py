"""An eleven-row panel whose report values were worked out by hand.

The rows are invented for the test.  They exercise rounding, age 0, tie
handling on the earliest month, a NULL seller, a five-digit month with a NULL
balance, a cohort without events, a duplicated row and a second cohort year.
"""

from datetime import date
from decimal import Decimal

import pytest

from cohortlens.operators import curves, extracts, views

ROWS = [
    ("L1", "012020", "012020", "A", "100", None, None),
    ("L1", "042020", "012020", "A", "100", "06", "89.50"),
    ("L2", "032020", "032020", "B", "200", "06", "200"),
    ("L3", "122020", "022020", "A", "300", None, None),
    ("L3", "012021", "022020", "A", "300", "01", "290"),
    ("L4", "022020", "022020", None, "400", None, None),
    ("L4", "72020", "022020", None, "400", "06", None),
    ("L5", "062020", "062020", "B", "500", None, None),
    ("L5", "062020", "062020", "B", "500", None, None),
    ("L6", "012021", "012021", "B", "600", None, None),
    ("L6", "032021", "012021", "B", "600", "06", "550"),
]
SCHEMA = ("loan_id string, act_period string, orig_date string, seller string, orig_upb decimal(18,2), "
          "zero_bal_code string, last_upb decimal(18,2), purpose string")


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(a, b, c, d, Decimal(e), f, Decimal(g) if g else None, "P") for a, b, c, d, e, f, g in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def events(panel):
    return extracts.repurchase_events(panel)


@pytest.fixture(scope="module")
def origs(panel):
    return extracts.originations(panel)


def test_events(events):
    rows = {r.orig_dated: r for r in events.collect()}
    assert len(rows) == 4
    l4 = [r for r in events.collect() if r.seller is None][0]
    assert l4.repurchase_upb is None and l4.orig_upb_at_terminal == 400 and l4.loan_age == 5
    l1 = [r for r in events.collect() if r.seller == "A"][0]
    assert l1.repurchase_upb == 90 and l1.loan_age == 3 and l1.loan_age_qtr == 1
    l6 = [r for r in events.collect() if r.orig_year == 2021][0]
    assert l6.loan_age == 2 and l6.loan_age_qtr == 0


def test_first_observations(panel):
    firsts = extracts.first_observations(panel).collect()
    assert len(firsts) == 7
    l3 = [r for r in firsts if r.loan_id == "L3"]
    assert len(l3) == 1 and l3[0].first_period == date(2020, 12, 1)
    assert sum(1 for r in firsts if r.loan_id == "L5") == 2


def test_originations(origs):
    got = {r.orig_dated: (r.orig_loan_count, r.orig_upb) for r in origs.collect()}
    assert got == {date(2020, 1, 1): (1, 100), date(2020, 2, 1): (2, 700), date(2020, 3, 1): (1, 200),
                   date(2020, 6, 1): (2, 1000), date(2021, 1, 1): (1, 600)}


def test_quarterly_curves(events, origs):
    rows = sorted(curves.quarterly_curves(events, origs).collect(), key=lambda r: (r.orig_quarter, r.loan_age_qtr))
    assert len(rows) == 4
    first = [r for r in rows if r.orig_quarter == date(2020, 3, 1)]
    assert [r.orig_loan_count for r in first] == [4, 4, 4] and first[0].orig_upb == 1000
    assert [r.cum_repurchase_rate for r in first] == pytest.approx([0.25, 0.5, 0.75])
    assert [r.cum_repurchase_upb_rate for r in first] == pytest.approx([0.2, 0.29, 0.29])
    assert [r.cum_orig_upb_at_terminal_rate for r in first] == pytest.approx([0.2, 0.3, 0.7])
    last = rows[-1]
    assert (last.orig_quarter, last.cum_repurchase_rate) == (date(2021, 3, 1), 1.0)
    assert last.cum_repurchase_upb_rate == pytest.approx(550 / 600)


def test_annual_curves(events, origs):
    rows = curves.annual_curves(events, origs).collect()
    assert len(rows) == 22
    body = {(r.orig_year, r.loan_age): r for r in rows if r.orig_loan_count is not None}
    expected = {
        (2020, 1): (None, None, 50.0, None, 35.0, None),
        (2020, 2): (None, None, 50.0, None, 35.0, None),
        (2020, 3): (2, 290, 50.0, 33.333, 35.0, 14.5),
        (2020, 4): (2, 290, 50.0, 33.333, 35.0, 14.5),
        (2021, 1): (None, None, 100.0, None, 100.0, None),
        (2021, 2): (1, 550, 100.0, 100.0, 100.0, 91.667),
    }
    got = {k: (r.cum_count, r.cum_upb, r.ult_repurch_rate, r.age_repurch_rate, r.ult_repurch_upb_rate,
               r.age_repurch_upb_rate) for k, r in body.items()}
    assert got == expected
    assert all(body[(2020, a)].orig_loan_count == 6 and body[(2020, a)].orig_upb == 2000 for a in (1, 2, 3, 4))
    padded = [r for r in rows if r.orig_loan_count is None]
    assert sorted((r.orig_year, r.loan_age) for r in padded) == sorted(
        (y, m) for y in (2020, 2021) for m in curves.MILESTONES)
    assert all(v is None for r in padded for k, v in r.asDict().items() if k not in ("orig_year", "loan_age"))


def test_rates_at_age_and_series(events, origs):
    annual = curves.annual_curves(events, origs)
    at3 = {r.orig_year: (r.age_repurch_rate, r.age_ult_diff) for r in views.rates_at_age(annual, 3).collect()}
    assert at3 == {2020: (33.333, pytest.approx(16.667))}
    series = {r.orig_year: r.points for r in views.annual_series(annual).collect()}
    assert [p.x for p in series[2021]] == [1, 2, 6, 12, 24, 36, 48, 54, 63, 72]
    assert series[2021][1].y == 100.0 and series[2021][0].y is None

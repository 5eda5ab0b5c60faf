"""Delinquency jobs on a small invented panel with results worked out by hand."""

from datetime import date

from cohortlens.operators.delinquency import delinquency_before_repurchase, delinquency_roll_rates

ROWS = [  # loan, month, status, exit code, origination month
    ("a", "012020", "00", None, "122019"), ("a", "022020", "01", None, "122019"), ("a", "022020", "XX", None, "122019"),
    ("a", "32020", "02", "06", "122019"), ("a", "032020", "02", "06", "022020"),
    ("b", "012020", "00", None, None), ("b", "022020", "00", "01", None), ("b", "042020", "00", None, None),
    ("c", "012020", "XX", "06", None), ("c", "132020", "05", None, None)]


def panel(spark):
    return spark.createDataFrame(ROWS + ROWS[:3], "loan_id string, act_period string, dlq_status string, zero_bal_code string, orig_date string")


def test_roll_rates(spark):
    got = {tuple(r) for r in delinquency_roll_rates(panel(spark)).collect()}
    assert got == {(0, 1, None, 1, 0.5), (0, None, "01", 1, 0.5), (1, None, "06", 1, 1.0)}


def test_before_repurchase(spark):
    got = {tuple(r) for r in delinquency_before_repurchase(panel(spark)).collect()}
    march, january = date(2020, 3, 1), date(2020, 1, 1)
    assert got == {("a", march, january, 2, 1, 0), ("a", march, date(2020, 2, 1), 1, 2, 1),
                   ("c", january, None, None, None, None)}

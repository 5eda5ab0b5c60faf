"""Payoffs, losses and case files on small invented panels, with results worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from cohortlens.operators import outcomes
from cohortlens.plans import queries
from cohortlens.sources.layout import panel_schema


def panel_of(spark, columns, rows):
    given = spark.createDataFrame(rows, f"{columns}")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in panel_schema()])


def test_payoff_speeds(spark):
    rows = [("A", "122020", "012019", "100.50", None), ("A", "122020", "012019", "100.50", None), ("A", "12021", None, None, "01"),
            ("B", "122020", "052019", "299", None), ("B", "012021", "052019", "280", None), ("B", "022021", "052019", None, "06"),
            ("C", "122020", "052019", "500", None), ("C", "022021", "052019", None, "01"),  # a month is missing
            ("D", "122020", None, "0.4", None), ("D", "012021", None, None, "01"), ("D", "x", None, "9", None)]
    panel = panel_of(spark, "loan_id string, act_period string, orig_date string, current_upb string, zero_bal_code string", rows)
    got = sorted(map(tuple, outcomes.payoff_speeds(panel).collect()))
    assert [row[:7] for row in got] == [(2019, date(2021, 1, 1), 2, 400, 101, 0, 101 / 400),
                                        (2019, date(2021, 2, 1), 1, 280, 0, 280, 0.0)]
    assert abs(got[0][7] - (1 - (299 / 400) ** 12)) < 1e-12 and got[1][7] == 0


def test_foreclosure_losses(spark):
    rows = [("A", "012021", "s", "012019", "100.5", "10.5", None), ("A", "022021", None, None, None, None, "30"),
            ("A", "012021", "r", "012019", "99", "10.5", None),  # of several values in one month the largest counts
            ("B", "012021", "s", "022019", "200", None, "250"), ("C", "012021", "s", "022019", "70", None, None),
            ("D", "012021", "s", "022019", None, "5", None), ("E", "x", "s", "022019", "80", "5", None),
            ("F", "012021", None, None, "0", "7", None)]
    panel = panel_of(spark, "loan_id string, act_period string, seller string, orig_date string, last_upb string, "
                            "foreclosure_costs string, net_sales_proceeds string", rows)
    got = {tuple(row) for row in outcomes.foreclosure_losses(panel).collect()}
    assert got == {("s", 2019, 2, 301, 11, 280, 32, 32 / 301), (None, None, 1, 0, 7, 0, 7, None)}


def test_case_files_hold_whole_loans(spark):
    rows = [("A", "012021", None, None), ("A", "022021", 5, "06"), ("A", "x", None, None), ("B", "012021", None, "06"),
            ("B", "022021", 6, None), ("C", "012021", None, None)]
    merged = panel_of(spark, "loan_id string, act_period string, line_id long, zero_bal_code string", rows)
    lines = spark.createDataFrame(rows, "loan_id string, act_period string, line_id long, zero_bal_code string")
    merged = merged.drop("zero_bal_code").join(lines, ["loan_id", "act_period"])
    got = sorted((r.loan_id, str(r.act_month), r.line_id) for r in outcomes.repurchase_case_files(merged).collect())
    assert got == [("A", "2021-01-01", None), ("A", "2021-02-01", 5), ("A", "None", None)]


def test_jobs_run_on_the_tables(spark, sf001):
    assert queries.payoff_speeds(spark, sf001).count() > 0
    assert queries.foreclosure_losses(spark, sf001).where("loans < 1").count() == 0
    files = queries.repurchase_case_files(spark, sf001)
    assert files.select("loan_id").distinct().count() == files.where(
        "line_id IS NOT NULL AND zero_bal_code = '06'").select("loan_id").distinct().count()

"""Month text parsing, quarter keys, ages and rounding rules."""

from datetime import date
from decimal import Decimal

from cohortlens.functions import (months_between_dates, parse_month, percent, quarter_key, quarter_label,
                                  quarters_between, ratio, round_whole)


def test_parse_month(spark):
    texts = ["072021", "72021", "122020", "012021", "132021", "000000", "2021-07", " 072021", "00",
             "0A2019", "072021\n", "7202", "1072021", "", None, "０７２０２１"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_month("t").alias("m")).collect())
    assert got["072021"] == got["72021"] == date(2021, 7, 1)
    assert got["122020"] == date(2020, 12, 1) and got["012021"] == date(2021, 1, 1)
    for bad in texts[4:]:
        assert got[bad] is None, bad


def test_quarters_and_ages(spark):
    df = spark.createDataFrame([(date(2020, 3, 1), date(2020, 4, 1)), (date(2020, 5, 1), date(2019, 12, 1))],
                               "a date, b date")
    rows = df.select(quarter_key("a").alias("qa"), quarter_key("b").alias("qb"),
                     months_between_dates("b", "a").alias("m"), quarters_between("b", "a").alias("q"),
                     quarter_label("a").alias("label")).collect()
    assert (rows[0].qa, rows[0].qb, rows[0].m, rows[0].q, rows[0].label) == (
        date(2020, 3, 1), date(2020, 6, 1), 1, 1, "2020Q1")
    assert (rows[1].qa, rows[1].m, rows[1].q, rows[1].label) == (date(2020, 6, 1), -5, -2, "2020Q2")


def test_rounding(spark):
    df = spark.createDataFrame([(Decimal("89.50"), 1, 3), (Decimal("-2.50"), 0, 0), (Decimal("2.49"), 1, 8),
                                (None, None, 4)], "x decimal(18,2), a bigint, b bigint")
    rows = df.select(round_whole("x").alias("w"), ratio("a", "b").alias("r"), percent("a", "b").alias("p")).collect()
    assert [r.w for r in rows] == [90, -3, 2, None]
    assert rows[0].p == 33.333 and rows[1].r is None and rows[1].p is None
    assert rows[2].p == 12.5 and rows[3].p is None


def test_percent_rounds_half_to_even_on_the_double(spark):
    # 1/8 = 12.5% exactly; 0.0125% and 0.0135% land on ties of the scaled double.
    df = spark.createDataFrame([(1, 8), (1, 8000), (27, 200000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [12.5, 0.012, 0.014]

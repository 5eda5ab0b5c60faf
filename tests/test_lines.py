"""Validation and typing of raw delivered lines.

The records below are invented for the test: one valid line and copies of
it damaged in the ways deliveries arrive damaged.
"""

from decimal import Decimal

import pytest

from cohortlens.operators import delivery
from cohortlens.sources.layout import PANEL_COLUMNS, PANEL_LAYOUT
from cohortlens.sources.lines import parse_lines


def make_line(**values) -> str:
    fields = [""] * len(PANEL_LAYOUT)
    for name, value in values.items():
        fields[PANEL_COLUMNS.index(name)] = value
    return "|".join(fields)


GOOD = dict(loan_id="100000000001", act_period="072021", seller="O'Dunmore \"Funding\"", orig_date="52021",
            orig_rate="3.1250", orig_upb="250000.00", loan_age="2", dti="36", zero_bal_code="06",
            last_upb="-1234.5", dlq_status="00")


def cases():
    good = make_line(**GOOD)
    return [
        (1, good, None, 108, None),
        (2, good + "\r", None, 108, None),
        (3, good + "\r\r", None, 108, None),
        (4, "", "empty", 1, None),
        (5, "\r", "empty", 1, None),
        (6, good + "|", "field_count", 109, None),
        (7, good.rsplit("|", 1)[0], "field_count", 107, None),
        (8, make_line(**{**GOOD, "oltv": "80.0"}), "bad_number", 108, 20),
        (9, make_line(**{**GOOD, "orig_upb": "N/A"}), "bad_number", 108, 10),
        (10, make_line(**{**GOOD, "orig_rate": "3.12345"}), "bad_number", 108, 8),
        (11, make_line(**{**GOOD, "dti": "2147483648"}), "bad_number", 108, 23),
        (12, make_line(**{**GOOD, "dti": " 36"}), "bad_number", 108, 23),
        (13, make_line(**{**GOOD, "orig_upb": "12345678901234567.00"}), "bad_number", 108, 10),
        (14, make_line(**{**GOOD, "act_period": "132021"}), None, 108, None),
        (15, make_line(**{**GOOD, "dti": "-7", "orig_upb": "0000000000000000001.5"}), None, 108, None),
    ]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "a.zip", "2021Q3.csv", i, line) for i, line, *_ in cases()]
    df = spark.createDataFrame(rows, "line_id bigint, archive_name string, member_name string, line_no int, line string")
    return parse_lines(df)


def test_reasons(parsed):
    got = {r.line_id: (r.reason, r.field_count, r.bad_field) for r in parsed.collect()}
    assert got == {i: (reason, count, bad) for i, _, reason, count, bad in cases()}


def test_typed_values(parsed):
    row = parsed.where("line_id = 2").first()
    assert row.seller == "O'Dunmore \"Funding\"" and row.orig_date == "52021"
    assert row.orig_rate == Decimal("3.1250") and row.last_upb == Decimal("-1234.50")
    assert row.loan_age == 2 and row.current_upb is None and row.zero_bal_code == "06"
    assert parsed.where("line_id = 14").first().act_period == "132021"
    assert parsed.where("line_id = 15").first().orig_upb == Decimal("1.50")


def test_quarantine_partitions_lines(parsed):
    bad = {r.line_id for r in delivery.quarantine_bad_lines(parsed).collect()}
    good = {r.line_id for r in parsed.where("reason IS NULL").collect()}
    assert bad.isdisjoint(good) and bad | good == set(range(1, 16))


def test_only_one_carriage_return_is_removed(parsed):
    assert parsed.where("line_id = 3").first().adr_upb == "\r"

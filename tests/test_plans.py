"""Physical plans: pushdown, pruning, map-side limits, broadcasts, no Python."""

import re

import pytest

from cohortlens.plans import queries, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[str]:
    listed = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    return [c.split("#")[0] for c in listed.split(",")]


def test_event_filter_and_columns_reach_the_scan(spark, sf001):
    plan = executed(queries.repurchase_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(zero_bal_code), EqualTo(zero_bal_code,06)]" in plan
    assert sorted(scanned_columns(plan)) == sorted(
        ["seller", "orig_upb", "act_period", "orig_date", "zero_bal_code", "last_upb"])


def test_earliest_rows_are_limited_before_the_shuffle(spark, sf001):
    df = queries.first_observations(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cohort_sizes_are_broadcast(spark, sf001):
    df = queries.quarterly_curves(spark, sf001)
    df.count()
    assert "BroadcastHashJoin" in executed(df)


@pytest.mark.parametrize("job", ["quarterly_curves", "annual_curves"
                                 
                                 ])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = executed(getattr(queries, job)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)

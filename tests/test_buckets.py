"""Originations from a panel in loan buckets need no shuffle by loan."""

from cohortlens.plans import queries

from conftest import assert_same_rows


def test_originations_read_loans_where_they_lie(spark, odd):
    for buckets in (3, 5):  # the second run replaces the table
        found = queries.originations_from_loan_buckets(spark, odd, buckets=buckets)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "Window" in plan
        assert "hashpartitioning(loan_id" not in plan
        assert_same_rows(found, queries.originations(spark, odd).collect())
    assert "hashpartitioning(loan_id" in queries.originations(spark, odd)._jdf.queryExecution().executedPlan().toString()

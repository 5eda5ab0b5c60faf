"""Atomic table replacement, report files and the year-partitioned layout."""

import uuid

import pytest
from pyspark.sql import functions as F
from cohortlens.session import run_dir
from cohortlens.sources.published import current_version, publish, read_published


def test_failed_write_keeps_previous_version(spark):
    root = run_dir(spark, "publish_test")
    publish(spark.range(5), root)
    first = current_version(spark, root)
    broken = spark.range(3).withColumn("x", F.raise_error(F.lit("disk full")))
    with pytest.raises(Exception):
        publish(broken, root)
    assert current_version(spark, root) == first
    assert read_published(spark, root).count() == 5
    publish(spark.range(7), root)
    assert read_published(spark, root).count() == 7 and current_version(spark, root) != first


def test_restatements_do_not_shuffle_the_wide_panel(spark, sf001):
    from cohortlens.plans import tables
    from cohortlens.operators.delivery import upsert_panel
    from cohortlens.sources.lines import parse_lines
    merged = upsert_panel(tables.panel(spark, sf001), parse_lines(tables.lines(spark, sf001)))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan

"""Streaming jobs give the batch answer whatever the batches, order or restarts."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import delivery
from cohortlens.plans import tables
from cohortlens.session import materialize, run_dir
from cohortlens.sources.lines import parse_lines
from cohortlens.streaming import batchlog
from cohortlens.streaming import jobs as sj


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return tables.lines(spark, sf001)


def test_restart_resumes_without_loss_or_repeats(spark, lines):
    root = run_dir(spark, "stream_restart")
    landing, out = f"{root}/landing", f"{root}/out"
    cut = lines.agg(F.percentile_approx("delivered_at", 0.5)).first()[0]
    sj.stage_lines(lines.where(F.col("delivered_at") <= cut), landing, files=3)
    sj.ingest(sj.line_stream(spark, landing, files_per_batch=1), out)
    first = sj.ingested_panel(spark, out).count()
    sj.stage_lines(lines.where(F.col("delivered_at") > cut), landing, files=3)
    sj.ingest(sj.line_stream(spark, landing, files_per_batch=1), out)
    sj.ingest(sj.line_stream(spark, landing, files_per_batch=1), out)
    got = sj.ingested_panel(spark, out)
    expected = delivery.valid_records(parse_lines(lines)).select(*delivery.RECORD_COLUMNS)
    assert 0 < first < got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_every_line_lands_once(spark, lines):
    landing = f"{run_dir(spark, 'stream_landing')}/landing"
    # Made-up deliveries: one without an archive name, then another that arrived at the same time.
    first = lines.limit(6).withColumn("archive_name", F.lit(None).cast("string")).withColumn(
        "delivered_at", F.lit("2020-01-01 00:00:00").cast("timestamp"))
    second = first.withColumn("line_id", -1 - F.col("line_id")).withColumn("archive_name", F.lit("second.zip"))
    first, second = materialize(first), materialize(second)
    for delivered in (first, first.unionByName(second), second):
        sj.stage_lines(delivered, landing, files=1)
    landed = [r.line_id for r in spark.read.parquet(landing).collect()]
    assert sorted(landed) == sorted(r.line_id for r in first.unionByName(second).collect())


def test_replayed_batch_is_not_written_twice(spark):
    root = run_dir(spark, "batchlog")
    df = spark.range(4)
    assert batchlog.commit_batch({"rows": df}, root, 0)
    assert not batchlog.commit_batch({"rows": df}, root, 0)
    assert batchlog.commit_batch({"rows": spark.range(2)}, root, 1)
    assert batchlog.read_batches(spark, root, "rows", "id bigint").count() == 6


def test_counts_ignore_batch_boundaries(spark, sf01):
    lines = tables.lines(spark, sf01)
    counts = {}
    for per_batch in (1, 4):
        root = run_dir(spark, "stream_counts")
        sj.stage_lines(lines, f"{root}/landing", files=4)
        sj.event_counts(sj.line_stream(spark, f"{root}/landing", per_batch), f"{root}/out")
        counts[per_batch] = sorted(tuple(r) for r in sj.current_counts(spark, f"{root}/out").collect())
    assert counts[1] == counts[4] and counts[1]


def test_dedupe_keeps_earliest_copy_even_when_late_copy_arrives_first(spark, lines):
    root = run_dir(spark, "stream_dedupe_order")
    landing = f"{root}/landing"
    late_first = lines.orderBy(F.desc("delivered_at"), F.desc("line_id"))
    late_first.coalesce(1).write.parquet(landing)
    sj.dedupe_lines(sj.line_stream(spark, landing), f"{root}/out")
    got = sj.deduped_lines(spark, f"{root}/out", landing)
    texts = lines.where(F.col("line") != "").select("line").distinct().count()
    assert got.count() == texts
    earliest = lines.where(F.col("line") != "").groupBy("line").agg(
        F.min(F.struct("delivered_at", "line_id")).alias("m")).select(F.col("m.line_id").alias("line_id"))
    assert got.select("line_id").exceptAll(earliest).count() == 0


def test_streamed_quarantine_matches_batch(spark, sf01):
    lines = tables.lines(spark, sf01)
    root = run_dir(spark, "stream_quarantine")
    sj.stage_lines(lines, f"{root}/landing", files=3)
    sj.ingest(sj.line_stream(spark, f"{root}/landing", files_per_batch=1), f"{root}/out")
    streamed = batchlog.read_batches(
        spark, f"{root}/out", "quarantine",
        "line_id bigint, archive_name string, member_name string, line_no int, line string, reason string, "
        "field_count int, bad_field int").select("line_id", "reason", "field_count", "bad_field")
    expected = delivery.quarantine_bad_lines(parse_lines(lines)).select("line_id", "reason", "field_count", "bad_field")
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).count() == 0
    panel = batchlog.read_batches(spark, f"{root}/out", "panel", "line_id bigint, pool_id string")
    assert panel.select("line_id").distinct().count() == panel.count()

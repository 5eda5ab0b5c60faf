"""Versions of loan-months: reruns, late lines and earlier states of the panel."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.delivery import upsert_panel
from cohortlens.plans import tables, version_store
from cohortlens.session import materialize, run_dir
from cohortlens.sources.layout import PANEL_COLUMNS
from cohortlens.sources.lines import parse_lines


@pytest.fixture(scope="module")
def store(spark, odd):
    """All lines in two runs that both hold some of them, so deliveries arrive in pieces."""
    root, panel, lines = run_dir(spark, "versions_test"), tables.panel(spark, odd), tables.lines(spark, odd)
    version_store.add_versions(panel, lines.where("line_id % 3 < 2"), root)
    version_store.add_versions(panel, lines.where("line_id % 3 > 0"), root)
    return root


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_pieces_give_the_versions_of_one_run(spark, odd, store):
    whole = version_store.panel_versions(tables.panel(spark, odd), tables.lines(spark, odd), run_dir(spark, "versions_whole"))
    assert same_rows(version_store.read_versions(spark, store).select(*whole.columns), whole)


def test_rerun_writes_nothing(spark, odd, store):
    before = version_store.PartStore(spark, store).folders
    version_store.add_versions(tables.panel(spark, odd), tables.lines(spark, odd), store)
    assert version_store.PartStore(spark, store).folders == before


def test_records_of_new_deliveries_are_written_out_once(spark, odd, monkeypatch):
    written = []
    monkeypatch.setattr(version_store, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    version_store.add_versions(tables.panel(spark, odd), tables.lines(spark, odd), run_dir(spark, "versions_new"))
    assert len(written) == 1


def test_panel_as_it_stood(spark, odd, store):
    panel, lines = tables.panel(spark, odd), tables.lines(spark, odd)
    times = [row.delivered_at for row in lines.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    middle = times[len(times) // 2]
    columns = ["line_id", *PANEL_COLUMNS]
    for time, delivered in ((datetime(1990, 1, 1), None), (middle, F.col("delivered_at") <= middle), (times[-1], F.lit(True))):
        stood = version_store.panel_as_of(spark, store, time).select(*columns)
        expected = (panel.withColumn("line_id", F.lit(None).cast("bigint")) if delivered is None
                    else upsert_panel(panel, parse_lines(lines.where(delivered))))
        assert same_rows(stood, expected.select(*columns))

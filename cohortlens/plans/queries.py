"""Named jobs over a data folder: each takes ``(spark, base_dir)``.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``base_dir`` (see :mod:`cohortlens.plans.tables`), composes the
operators and returns a lazy DataFrame; nothing is collected to the driver.

Jobs that write take a ``target`` folder.  A second run on the same target
replaces its tables and resumes its streams; without one, each run writes to
a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import parse_month
from cohortlens.operators import (curves, delinquency, delivery, estimates, extracts, outcomes, outlook, peers,
                                   views)
from cohortlens.plans import chart_functions, extract_store, tables, version_store
from cohortlens.session import materialize, run_dir
from cohortlens.sources.buckets import publish_by_loan
from cohortlens.sources.lines import parse_lines
from cohortlens.streaming import jobs as streams


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.repurchase_events(tables.panel(spark, base_dir))


def _origs(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.originations(tables.panel(spark, base_dir))


def repurchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _events(spark, base_dir)


def terminations_by_code(spark: SparkSession, base_dir: str, code: str = "01") -> DataFrame:
    return extracts.terminations_by_code(tables.panel(spark, base_dir), code)


def first_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.first_observations(tables.panel(spark, base_dir))


def originations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _origs(spark, base_dir)


def originations_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.originations_by_quarter(_origs(spark, base_dir))


def quarterly_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.quarterly_curves(_events(spark, base_dir), _origs(spark, base_dir))


def recent_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.recent_curves(quarterly_curves(spark, base_dir))


def cohort_age_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.cohort_age_grid(_events(spark, base_dir))


def cumulative_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.cumulative_by_age(_events(spark, base_dir))


def cumulative_by_age_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.cumulative_by_age(_events(spark, base_dir), inclusive=True)


def cohort_ultimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.cohort_ultimates(_events(spark, base_dir), _origs(spark, base_dir))


def annual_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.annual_curves(_events(spark, base_dir), _origs(spark, base_dir))


def _curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarterly_curves(spark, base_dir)


def _seller_firsts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.first_observations(tables.panel(spark, base_dir), extra=("seller",))


def rates_at_age(spark: SparkSession, base_dir: str, age: int = 3) -> DataFrame:
    return views.rates_at_age(annual_curves(spark, base_dir), age)


def annual_series(spark: SparkSession, base_dir: str, metric: str = views.DEFAULT_METRIC) -> DataFrame:
    return views.annual_series(annual_curves(spark, base_dir), metric)


def quarterly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.quarterly_series(recent_curves(spark, base_dir))


def milestone_rates_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return views.milestone_rates_wide(annual_curves(spark, base_dir))


def cohort_rank_at_age(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return views.cohort_rank_at_age(_curves(spark, base_dir), k)


def payoff_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.payoff_speeds(tables.panel(spark, base_dir))


def foreclosure_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.foreclosure_losses(tables.panel(spark, base_dir))


def repurchase_case_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.repurchase_case_files(
        delivery.upsert_panel(tables.panel(spark, base_dir), parse_lines(tables.lines(spark, base_dir))))


def originations_from_loan_buckets(spark: SparkSession, base_dir: str, target: str | None = None,
                                   table: str = "loan_panel_by_loan", buckets: int | None = None) -> DataFrame:
    """Lay the panel out by loan and count originations from it; the count itself moves no loan between tasks."""
    by_loan = publish_by_loan(tables.panel(spark, base_dir), table, target or run_dir(spark, "panel_by_loan"),
                              buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return extracts.originations(by_loan)


def update_report_extracts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    return extract_store.update_report_extracts(tables.panel(spark, base_dir), tables.lines(spark, base_dir),
                                                target or run_dir(spark, "report_extracts"))


def panel_versions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    return version_store.panel_versions(tables.panel(spark, base_dir), tables.lines(spark, base_dir),
                                        target or run_dir(spark, "panel_versions"))


def repurchase_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    return peers.repurchase_peers(tables.panel(spark, base_dir))


def duplicate_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.duplicate_lines_report(tables.lines(spark, base_dir))


def delinquency_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return delinquency.delinquency_roll_rates(tables.panel(spark, base_dir))


def delinquency_before_repurchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return delinquency.delinquency_before_repurchase(tables.panel(spark, base_dir))


def projected_cohort_repurchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return outlook.projected_cohort_repurchases(
        tables.panel(spark, base_dir), _events(spark, base_dir), _origs(spark, base_dir))


def seller_expected_repurchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return outlook.seller_expected_repurchases(_events(spark, base_dir), _seller_firsts(spark, base_dir))


def delivery_effect_on_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly curves before and after the deliveries are merged, without publishing anything."""
    merged = delivery.upsert_panel(tables.panel(spark, base_dir), parse_lines(tables.lines(spark, base_dir)))
    after = curves.quarterly_curves(extracts.repurchase_events(merged), extracts.originations(merged))
    return outlook.delivery_effect_on_curves(_curves(spark, base_dir), after)


def approx_distinct_loans_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_distinct_loans_by_cohort(tables.panel(spark, base_dir))


def approx_event_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_event_age_quantiles(tables.panel(spark, base_dir))


def sampled_cohort_rates(spark: SparkSession, base_dir: str, fraction: float = 0.1) -> DataFrame:
    return estimates.sampled_cohort_rates(tables.panel(spark, base_dir), fraction)


def _landed(spark: SparkSession, base_dir: str, root: str) -> tuple[str, str]:
    """Land the deliveries that ``root`` does not have yet; return its landing and output folders."""
    streams.stage_lines(tables.lines(spark, base_dir), f"{root}/landing")
    return f"{root}/landing", f"{root}/out"


def stream_panel_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    landing, out = _landed(spark, base_dir, target or run_dir(spark, "stream_ingest"))
    streams.ingest(streams.line_stream(spark, landing), out)
    return streams.ingested_panel(spark, out)


def _state_partitions(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def stream_event_counts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    landing, out = _landed(spark, base_dir, target or run_dir(spark, "stream_event_counts"))
    streams.event_counts(streams.line_stream(spark, landing), out, state_partitions=_state_partitions(spark))
    return streams.current_counts(spark, out)


def stream_seller_counts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    landing, out = _landed(spark, base_dir, target or run_dir(spark, "stream_seller_counts"))
    streams.event_counts(streams.line_stream(spark, landing), out, by_seller=True,
                         state_partitions=_state_partitions(spark))
    return streams.current_counts(spark, out, by_seller=True)


def stream_dedupe_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    landing, out = _landed(spark, base_dir, target or run_dir(spark, "stream_dedupe"))
    streams.dedupe_lines(streams.line_stream(spark, landing), out, state_partitions=_state_partitions(spark))
    return streams.deduped_lines(spark, out, landing)


def stream_loan_latest_status(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    landing, out = _landed(spark, base_dir, target or run_dir(spark, "stream_latest_status"))
    streams.loan_latest_status(streams.line_stream(spark, landing), out, state_partitions=_state_partitions(spark))
    return streams.latest_status(spark, out)

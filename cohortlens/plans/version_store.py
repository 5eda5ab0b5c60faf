"""Every version of each loan-month, so that any earlier report can be reproduced.

The store holds the panel as it was first taken over and every delivered
record since, in one part per delivery.  Nothing is stored about when a version
ended: the next delivery of the same loan-month tells.  So a new delivery adds
its own part and leaves all others as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import parse_month
from cohortlens.functions.duck import month_sql
from cohortlens.operators.delivery import LOAN_MONTH, VALID_RECORDS_SQL, dated_records
from cohortlens.session import materialize
from cohortlens.sources.layout import panel_schema
from cohortlens.sources.lines import parse_lines
from cohortlens.sources.parts import PartStore, same_keys

#: All fields of a record, where it came from, and the delivery whose part it lies in.
VERSIONS = (panel_schema().add("line_id", T.LongType()).add("valid_from", T.TimestampType())
            .add("act_month", T.DateType()).add("delivery", T.LongType()))
RESULT = ["loan_id", "act_month", "line_id", "valid_from", "valid_to", "seller", "current_upb", "dlq_status",
          "zero_bal_code", "last_upb"]


def add_versions(panel: DataFrame, lines: DataFrame, root: str) -> None:
    """Add the records of ``lines`` that the store under ``root`` lacks; a new store takes over ``panel`` first.

    Of records with the same loan, month and delivery time the one with the
    largest ``line_id`` counts, whether they come in one run or in several.
    """
    store = PartStore(lines.sparkSession, root)
    before = dict(store.folders)
    if not before:
        store.replace("versions", VERSIONS, "delivery", None, panel.select(
            "*", F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("timestamp").alias("valid_from"),
            parse_month("act_period").alias("act_month"), F.lit(None).cast("bigint").alias("delivery")))
    newest = Window.partitionBy(*LOAN_MONTH, "delivered_at").orderBy(F.desc("line_id"))
    records = materialize(dated_records(parse_lines(lines)).withColumn("nth", F.row_number().over(newest)).where("nth = 1")
                          .withColumn("valid_from", F.col("delivered_at"))
                          .withColumn("delivery", F.unix_micros("delivered_at")).select(*VERSIONS.names))
    keys = [*LOAN_MONTH, "delivery"]
    deliveries = {str(row.delivery) for row in records.select("delivery").distinct().collect()}
    new = records
    if store.parts("versions") & deliveries:
        held = store.read("versions", VERSIONS, deliveries).select(*keys, F.col("line_id").alias("held_line"))
        new = materialize(records.join(held, same_keys(records, held, keys), "left")
                          .where("held_line IS NULL OR line_id > held_line").select(*[records[c] for c in VERSIONS.names]))
    store.replace("versions", VERSIONS, "delivery", new.select(*keys), new, LOAN_MONTH + ["delivery"])
    if store.folders != before:
        store.commit()


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions with the time they were valid: ``valid_from`` (NULL: from the start) to ``valid_to`` (NULL: still).

    Each delivered version ends the one before it.  Only keys and times are
    sorted to see which; full rows then meet that list, which is as long as
    the deliveries.
    """
    versions = PartStore(spark, root).read("versions", VERSIONS)
    in_order = Window.partitionBy(*LOAN_MONTH).orderBy("valid_from")
    ends = versions.where("valid_from IS NOT NULL").select(
        F.col("loan_id").alias("ended_loan"), F.col("act_month").alias("ended_month"),
        F.lag("valid_from").over(in_order).alias("ended_from"), F.col("valid_from").alias("valid_to"))
    same_version = (F.col("loan_id").eqNullSafe(F.col("ended_loan")) & (F.col("act_month") == F.col("ended_month"))
                    & F.col("valid_from").eqNullSafe(F.col("ended_from")))
    return versions.join(ends, same_version, "left").select(*[c for c in VERSIONS.names if c != "delivery"], "valid_to")


def panel_as_of(spark: SparkSession, root: str, time: datetime) -> DataFrame:
    """The panel as it stood at ``time``, with the deliveries of that very moment."""
    moment = F.lit(time)
    return read_versions(spark, root).where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= moment))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_from", "valid_to")


def panel_versions(panel: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Bring the store up to date and return every version with its main columns."""
    add_versions(panel, lines, root)
    return read_versions(lines.sparkSession, root).select(*RESULT)


# Reference statement of panel_versions.
PANEL_VERSIONS_SQL = f"""
WITH d AS (
  SELECT *, {month_sql('act_period')} AS act_month FROM ({VALID_RECORDS_SQL}) WHERE {month_sql('act_period')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id, {month_sql('act_period')}, delivered_at ORDER BY line_id DESC) = 1)
SELECT p.loan_id, {month_sql('p.act_period')} AS act_month, CAST(NULL AS BIGINT) AS line_id, CAST(NULL AS TIMESTAMP) AS valid_from,
  (SELECT min(delivered_at) FROM d WHERE d.loan_id = p.loan_id AND d.act_month = {month_sql('p.act_period')}) AS valid_to,
  p.seller, p.current_upb, p.dlq_status, p.zero_bal_code, p.last_upb FROM loan_perf p
UNION ALL
SELECT loan_id, act_month, line_id, delivered_at, lead(delivered_at) OVER (PARTITION BY loan_id, act_month ORDER BY delivered_at),
  seller, current_upb, dlq_status, zero_bal_code, last_upb FROM d"""

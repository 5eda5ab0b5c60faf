"""Repurchased loans beside their most similar loans that were never repurchased.

Loans are compared by the few values that describe them, not one by one: all
loans of a cohort with the same score and loan-to-value ratio form a cell, and
the nearest cell is found by running over the sorted values.  So a cohort with
millions of loans costs no more than its different scores and ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parse_month, quarter_key
from cohortlens.functions.duck import month_sql, quarter_sql
from cohortlens.operators.extracts import REPURCHASE_CODE
from cohortlens.session import materialize

COHORT = ["orig_quarter", "purpose", "occ_stat"]
DESCRIBED_BY = ["orig_dated", "seller", "purpose", "occ_stat", "cscore_b", "oltv"]


def described_loans(panel: DataFrame) -> DataFrame:
    """One row per loan: its smallest values in its earliest month, and whether it was ever repurchased."""
    rows = panel.select("loan_id", parse_month("act_period").alias("month"), parse_month("orig_date").alias("orig_dated"),
                        *DESCRIBED_BY[1:], F.coalesce(F.col("zero_bal_code") == REPURCHASE_CODE, F.lit(False)).alias("event"))
    months = rows.groupBy("loan_id", "month").agg(*[F.min(c).alias(c) for c in DESCRIBED_BY], F.max("event").alias("event"))
    loans = months.groupBy("loan_id").agg(
        F.min(F.when(F.col("month").isNotNull(), F.struct("month", *DESCRIBED_BY))).alias("first"),
        F.max("event").alias("repurchased"))
    return loans.where(F.col("first").isNotNull()).select(
        "loan_id", "first.*", "repurchased").withColumn("orig_quarter", quarter_key("orig_dated"))


def nearest_values(wanted: DataFrame, offered: DataFrame, group: list[str], value: str, found: str) -> DataFrame:
    """Every row of ``wanted`` with the offered ``value`` nearest to its own in its group, as ``found``.

    If the next one below and the next one above are equally near, both are
    returned.  Rows whose group offers nothing are left out.
    """
    values = wanted.select(*group, value).distinct().withColumn("offer", F.lit(None).cast("int")).unionByName(
        offered.select(*group, value).distinct().withColumn("offer", F.col(value)))
    window = Window.partitionBy(*group).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    around = values.select(*group, value, "offer", F.max("offer").over(window.orderBy(value)).alias("below"),
                           F.min("offer").over(window.orderBy(F.desc(value))).alias("above"))
    gap = F.least(F.col(value) - F.col("below"), F.col("above") - F.col(value))
    near = F.array_distinct(F.filter(F.array("below", "above"), lambda v: F.abs(v - F.col(value)) == gap))
    nearest = around.select(*group, value, F.explode(near).alias(found)).distinct()
    return wanted.join(nearest, [*group, value])


def repurchase_peers(panel: DataFrame) -> DataFrame:
    """The most similar never repurchased loan of each repurchased loan.

    Peers share the origination quarter, purpose and occupancy, and have the
    nearest credit score, then the nearest loan-to-value ratio, then the
    smallest identifier.  Loans that lack any of these values have no peer.
    """
    loans = materialize(described_loans(panel))
    complete = loans.dropna(subset=[*COHORT, "cscore_b", "oltv"])
    cell = [*COHORT, "cscore_b", "oltv"]
    offered = complete.where("NOT repurchased").groupBy(*cell).agg(F.min(F.struct("loan_id", "seller")).alias("peer"))
    wanted = complete.where("repurchased").select(*cell).distinct()
    by_score = nearest_values(wanted, offered, COHORT, "cscore_b", "peer_score").withColumnRenamed("cscore_b", "own_score")
    at_score = offered.withColumnRenamed("cscore_b", "peer_score")
    by_ratio = nearest_values(by_score, at_score, [*COHORT, "peer_score"], "oltv", "peer_ltv")
    candidates = by_ratio.join(at_score.withColumnRenamed("oltv", "peer_ltv"), [*COHORT, "peer_score", "peer_ltv"])
    best = candidates.groupBy(*COHORT, F.col("own_score").alias("cscore_b"), "oltv").agg(
        F.min(F.struct(F.abs(F.col("peer_ltv") - F.col("oltv")).alias("gap"), F.col("peer.loan_id").alias("loan_id"),
                       F.col("peer.seller").alias("seller"), "peer_score", "peer_ltv")).alias("best"))
    return loans.where("repurchased").join(best, cell, "left").select(
        "loan_id", "orig_quarter", "seller", F.col("best.loan_id").alias("peer_loan_id"),
        F.col("best.seller").alias("peer_seller"), (F.col("best.peer_score") - F.col("cscore_b")).alias("score_gap"),
        (F.col("best.peer_ltv") - F.col("oltv")).alias("ltv_gap"))


# Reference statement of repurchase_peers: every loan is compared with every other one of its cohort.
REPURCHASE_PEERS_SQL = f"""
WITH p AS (SELECT *, {month_sql('act_period')} AS m, {month_sql('orig_date')} AS o FROM loan_perf),
l AS (
  SELECT loan_id, {quarter_sql('min(o)')} AS orig_quarter, min(seller) AS seller, min(purpose) AS purpose,
    min(occ_stat) AS occ_stat, min(cscore_b) AS cscore_b, min(oltv) AS oltv,
    loan_id IN (SELECT loan_id FROM loan_perf WHERE zero_bal_code = '06') AS repurchased
  FROM p WHERE m = (SELECT min(m) FROM p q WHERE q.loan_id = p.loan_id) GROUP BY loan_id)
SELECT a.loan_id, a.orig_quarter, a.seller, b.loan_id AS peer_loan_id, b.seller AS peer_seller,
  b.cscore_b - a.cscore_b AS score_gap, b.oltv - a.oltv AS ltv_gap
FROM (SELECT * FROM l WHERE repurchased) a LEFT JOIN (SELECT * FROM l WHERE NOT repurchased) b
  ON a.orig_quarter = b.orig_quarter AND a.purpose = b.purpose AND a.occ_stat = b.occ_stat
  AND a.cscore_b IS NOT NULL AND a.oltv IS NOT NULL AND b.cscore_b IS NOT NULL AND b.oltv IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.loan_id
  ORDER BY abs(b.cscore_b - a.cscore_b), abs(b.oltv - a.oltv), b.loan_id) = 1"""

"""How loans move between delinquency statuses, and how they stood before a repurchase.

All rows of a loan in one month make one record, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import months_between_dates, parse_month
from cohortlens.operators.extracts import REPURCHASE_CODE


def loan_months(panel: DataFrame) -> DataFrame:
    """One record per loan and reporting month.

    ``months_delinquent`` is the highest status that is a number, ``exit`` the
    smallest zero-balance code; rows whose month cannot be read are left out.
    """
    status = F.when(F.col("dlq_status").rlike("^[0-9]+\\z"), F.col("dlq_status").try_cast("int"))
    repurchased = F.col("zero_bal_code") == REPURCHASE_CODE
    return (panel.select("loan_id", parse_month("act_period").alias("act_month"), status.alias("status"), "zero_bal_code",
                         F.when(repurchased, parse_month("orig_date")).alias("orig_month"), repurchased.alias("repurchased"))
            .where(F.col("act_month").isNotNull()).groupBy("loan_id", "act_month")
            .agg(F.max("status").alias("months_delinquent"), F.min("zero_bal_code").alias("exit"),
                 F.min("orig_month").alias("orig_month"),
                 F.coalesce(F.max("repurchased"), F.lit(False)).alias("repurchased")))


def delinquency_roll_rates(panel: DataFrame) -> DataFrame:
    """Per delinquency status: where loans stand one month later, exits included."""
    by_loan = Window.partitionBy("loan_id").orderBy("act_month")
    following = F.lead(F.struct("act_month", "months_delinquent", "exit")).over(by_loan)
    moves = (loan_months(panel).withColumn("next", following)
             .where(F.col("exit").isNull() & (F.col("next.act_month") == F.add_months("act_month", 1)))
             .groupBy("months_delinquent",
                      F.when(F.col("next.exit").isNull(), F.col("next.months_delinquent")).alias("next_months_delinquent"),
                      F.col("next.exit").alias("next_exit"))
             .agg(F.count(F.lit(1)).alias("loan_months")))
    total = F.sum("loan_months").over(Window.partitionBy("months_delinquent"))
    return moves.withColumn("share", F.col("loan_months") / total)


def delinquency_before_repurchase(panel: DataFrame) -> DataFrame:
    """Each repurchase with the loan's earlier months and its delinquency in them.

    Only repurchased loans are followed; a repurchase without earlier months
    has one row with nulls.
    """
    months = loan_months(panel.join(
        panel.where(F.col("zero_bal_code") == REPURCHASE_CODE).select("loan_id").distinct(), "loan_id", "left_semi"))
    earlier = F.collect_list(F.struct("act_month", "months_delinquent")).over(
        Window.partitionBy("loan_id").orderBy("act_month").rowsBetween(Window.unboundedPreceding, -1))
    return (months.withColumn("earlier", earlier).where("repurchased")
            .select("loan_id", F.col("act_month").alias("repurchase_month"), "orig_month",
                    F.explode_outer("earlier").alias("before"))
            .select("loan_id", "repurchase_month", "before.act_month",
                    months_between_dates("repurchase_month", "before.act_month").alias("months_before"),
                    months_between_dates("before.act_month", "orig_month").alias("loan_age"),
                    "before.months_delinquent"))

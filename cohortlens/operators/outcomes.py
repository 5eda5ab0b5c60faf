"""What becomes of loans: how fast they are paid off, what bad ends cost, and the files of repurchased ones."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parse_month, round_whole
from cohortlens.functions.numbers import ratio
from cohortlens.operators.extracts import REPURCHASE_CODE

PAID_OFF_CODE = "01"

COSTS = ["foreclosure_costs", "property_preservation_and_repair_costs", "asset_recovery_costs",
         "miscellaneous_holding_expenses_and_credits", "associated_taxes_for_holding_property"]
PROCEEDS = ["net_sales_proceeds", "credit_enhancement_proceeds", "repurchases_make_whole_proceeds",
            "other_foreclosure_proceeds"]


def payoff_speeds(panel: DataFrame) -> DataFrame:
    """Per origination year and month: the balance that was open a month before, and the part paid off since.

    All rows of a loan and month count as one record, so repeated rows change
    nothing.  The panel is dealt out by loan once; merging a month's rows and
    finding the next month both happen there.
    """
    records = (panel.select("loan_id", parse_month("act_period").alias("month"), "zero_bal_code", "current_upb",
                            parse_month("orig_date").alias("orig_dated"))
               .where("month IS NOT NULL").repartition("loan_id").groupBy("loan_id", "month")
               .agg(F.min("zero_bal_code").alias("exit"), round_whole(F.max("current_upb")).alias("balance"),
                    F.min("orig_dated").alias("orig_dated")))
    later = Window.partitionBy("loan_id").orderBy("month")
    pairs = (records.withColumn("next", F.lead(F.struct("month", "exit")).over(later))
             .where("exit IS NULL AND balance > 0 AND next.month = add_months(month, 1)"))

    def left_by(code: str):
        return F.sum(F.when(F.col("next.exit") == code, F.col("balance")).otherwise(0))

    speeds = pairs.groupBy(F.year("orig_dated").alias("orig_year"), F.col("next.month").alias("act_month")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("opening_upb"),
        left_by(PAID_OFF_CODE).alias("paid_off_upb"), left_by(REPURCHASE_CODE).alias("repurchased_upb"))
    return (speeds.withColumn("monthly_rate", ratio("paid_off_upb", "opening_upb"))
            .withColumn("yearly_rate", 1 - F.pow(1 - F.col("monthly_rate"), 12)))


def foreclosure_losses(panel: DataFrame) -> DataFrame:
    """Per seller and origination year: balance, costs and proceeds of the loans that ended with either.

    A loan's value of a column is the one of its latest month that has any,
    the largest if there are several.  Only loans with an amount are
    gathered, which are few.
    """
    amounts = [*COSTS, *PROCEEDS]
    ended = panel.where(F.coalesce(*amounts).isNotNull()).select("loan_id").distinct()
    rows = panel.join(ended, "loan_id", "left_semi").withColumn("month", parse_month("act_period")).where(
        "month IS NOT NULL")
    latest = [F.max(F.when(F.col(name).isNotNull(), F.struct("month", F.col(name).alias("value"))))["value"].alias(name)
              for name in ("seller", "orig_date", "last_upb", *amounts)]
    loans = rows.groupBy("loan_id").agg(*latest).where(
        F.col("last_upb").isNotNull() & F.coalesce(*amounts).isNotNull())

    def total(names: list[str]):
        return reduce(add, [F.coalesce(round_whole(name), F.lit(0)) for name in names])

    sums = (loans.select("seller", F.year(parse_month("orig_date")).alias("orig_year"), round_whole("last_upb").alias("upb"),
                         total(COSTS).alias("costs"), total(PROCEEDS).alias("proceeds"))
            .groupBy("seller", "orig_year")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("upb").alias("last_upb"), F.sum("costs").alias("costs"),
                 F.sum("proceeds").alias("proceeds")))
    return sums.withColumn("net_loss", F.expr("last_upb + costs - proceeds")).withColumn(
        "severity", ratio("net_loss", "last_upb"))


def repurchase_case_files(merged: DataFrame) -> DataFrame:
    """Every row of the merged panel of each loan that a delivered record reports as repurchased."""
    reported = merged.where(F.col("line_id").isNotNull() & (F.col("zero_bal_code") == REPURCHASE_CODE))
    return merged.join(reported.select("loan_id").distinct(), "loan_id", "left_semi").select(
        "loan_id", parse_month("act_period").alias("act_month"), "line_id", "seller", "orig_date", "current_upb",
        "dlq_status", "zero_bal_code", "last_upb")

"""What to expect of cohorts and sellers, and how new deliveries change the picture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import parse_month, quarters_between, ratio
from cohortlens.operators.extracts import originations_by_quarter


def projected_cohort_repurchases(panel: DataFrame, events: DataFrame, origs: DataFrame) -> DataFrame:
    """Per origination quarter: repurchases so far and those still expected.

    A cohort that has been observed up to some age is expected to follow the
    market at all later ages: the rate at an age is that of all cohorts old
    enough to show it.  Cohorts and repurchases share one table by quarter and
    age, so the windows over all of it run over a few calendar-bounded rows.
    """
    end = panel.select(F.max(parse_month("act_period"))).scalar()
    cohorts = originations_by_quarter(origs).select(
        "orig_quarter", quarters_between(end, "orig_quarter").alias("age"), "orig_loan_count",
        F.lit(0).cast("bigint").alias("repurchases"))
    repurchases = (events.where(F.col("orig_quarter").isNotNull() & F.col("repurchase_quarter").isNotNull())
                   .groupBy("orig_quarter", F.col("loan_age_qtr").alias("age"))
                   .agg(F.sum("loan_count").alias("repurchases"))
                   .select("orig_quarter", "age", F.lit(0).cast("bigint").alias("orig_loan_count"), "repurchases"))
    cohort = Window.partitionBy("orig_quarter")
    oldest_first = Window.orderBy(F.desc("age"))
    observed = oldest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    older = oldest_first.rangeBetween(Window.unboundedPreceding, -1)
    rates = (cohorts.unionByName(repurchases)
             .withColumn("cohort_loans", F.sum("orig_loan_count").over(cohort))
             .withColumn("repurchased", F.sum("repurchases").over(cohort))
             .where(F.col("cohort_loans") > 0)
             .withColumn("rate", ratio("repurchases", F.sum("orig_loan_count").over(observed)))
             .withColumn("later_rates", F.coalesce(F.sum("rate").over(older), F.lit(0.0))))
    expected = F.col("orig_loan_count") * F.col("later_rates")
    return rates.where(F.col("orig_loan_count") > 0).select(
        "orig_quarter", "orig_loan_count", "repurchased", F.col("age").alias("observed_age"),
        expected.alias("expected_later"),
        ratio(F.col("repurchased") + expected, "orig_loan_count").alias("projected_rate"))


def seller_expected_repurchases(events: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each seller's repurchases beside those of equally old loans in the whole market.

    ``firsts`` are earliest-row observations with their seller.  Loans without
    a seller count for the market only.
    """
    loans = firsts.groupBy("seller", "orig_quarter").agg(F.count(F.lit(1)).alias("loans"))
    repurchases = events.groupBy("seller", "orig_quarter").agg(F.sum("loan_count").alias("events"))
    market = Window.partitionBy("orig_quarter")
    cohorts = (loans.unionByName(repurchases, allowMissingColumns=True).where(F.col("orig_quarter").isNotNull())
               .groupBy("seller", "orig_quarter")
               .agg(F.sum("loans").alias("loans"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"))
               .withColumn("market_rate", ratio(F.sum("events").over(market), F.sum("loans").over(market))))
    return (cohorts.where(F.col("seller").isNotNull() & (F.col("loans") > 0)).groupBy("seller")
            .agg(F.sum("loans").alias("loans"), F.sum("events").alias("events"),
                 F.sum(F.col("loans") * F.col("market_rate")).alias("expected"))
            .withColumn("ratio", ratio("events", "expected")))


def delivery_effect_on_curves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two states of the quarterly curves side by side; a side without the point has nulls."""
    point = ["orig_quarter", "repurchase_quarter", "loan_age_qtr"]
    measures = ["loan_count", "repurchase_upb", "orig_loan_count", "orig_upb", "cum_repurchase_rate"]

    def side(curves: DataFrame, ending: str) -> DataFrame:
        return curves.select(*point, *[F.col(c).alias(f"{c}_{ending}") for c in measures])

    return side(before, "before").join(side(after, "after"), point, "full").select(
        *point, *[f"{c}_{ending}" for c in measures for ending in ("before", "after")])

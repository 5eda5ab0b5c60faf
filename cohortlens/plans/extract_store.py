"""The two report extracts, kept current without recounting the panel.

The extracts are sums, so a delivery changes them by what it takes away and
what it adds.  To know what that is, the store keeps the few panel rows that
the extracts are made of: the repurchase rows, and each loan's earliest rows.
It also remembers which version of a loan-month was delivered last, so lines
that come again or late are not counted.  All tables change with one commit.

A delivery never removes a loan-month, it only replaces or adds one.  A loan's
earliest month therefore never gets later, and its latest state can be told
from the earliest rows and the delivery alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import parse_month, round_whole
from cohortlens.operators.delivery import LOAN_MONTH, latest_records, newer_records
from cohortlens.operators.extracts import REPURCHASE_CODE, earliest_rows
from cohortlens.session import materialize
from cohortlens.sources.lines import parse_lines
from cohortlens.sources.parts import PartStore, same_keys


_TYPES = {"string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(), "bigint": T.LongType(),
          "timestamp": T.TimestampType()}


def _schema(text: str) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, text.split(", "))])


VERSIONS = _schema("loan_id string, act_month date, act_year int, delivered_at timestamp, line_id bigint")
EVENT_ROWS = _schema("loan_id string, act_month date, act_year int, seller string, orig_dated date, "
                     "repurchase_upb bigint, orig_upb bigint")
FIRST_ROWS = _schema("loan_id string, act_month date, act_year int, orig_dated date, orig_upb bigint")

#: The stored extracts: keys, then sums, each with the number of its values that are not NULL.
REPURCHASES = _schema("seller string, orig_dated date, act_month date, loan_count bigint, repurchase_upb bigint, "
                      "n_repurchase_upb bigint, orig_upb bigint, n_orig_upb bigint")
ORIGINATIONS = _schema("orig_dated date, loan_count bigint, orig_upb bigint, n_orig_upb bigint")


def _parts_of_extract(extract: T.StructType) -> tuple[list[str], list[str]]:
    """Names of the keys and of the sums of a stored extract."""
    at = extract.names.index("loan_count")
    return extract.names[:at], [name for name in extract.names[at + 1:] if not name.startswith("n_")]


def signed_rows(rows: DataFrame, sign: int, extract: T.StructType) -> DataFrame:
    """What rows add to the sums of an extract (1) or take away from them (-1), not yet added up."""
    keys, values = _parts_of_extract(extract)
    counted = [column for value in values for column in (
        (F.coalesce(F.col(value), F.lit(0)) * sign).alias(value),
        F.when(F.col(value).isNotNull(), sign).otherwise(0).cast("bigint").alias(f"n_{value}"))]
    return rows.select(*keys, F.lit(sign).cast("bigint").alias("loan_count"), *counted)


def _change_extract(store: PartStore, name: str, extract: T.StructType, gone: DataFrame | None, new: DataFrame) -> None:
    """Add new rows to a stored extract and take gone ones away; groups without rows disappear."""
    changes = store.read(name, extract).unionByName(signed_rows(new, 1, extract))
    if gone is not None:
        changes = changes.unionByName(signed_rows(gone, -1, extract))
    keys, _ = _parts_of_extract(extract)
    sums = [F.sum(column).alias(column) for column in extract.names if column not in keys]
    store.replace(name, extract, None, None, changes.groupBy(*keys).agg(*sums).where("loan_count <> 0"))


def _event_rows(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("zero_bal_code") == REPURCHASE_CODE).withColumn("act_month", parse_month("act_period"))
            .select("loan_id", "act_month", F.year("act_month").alias("act_year"), "seller",
                    parse_month("orig_date").alias("orig_dated"), round_whole("last_upb").alias("repurchase_upb"),
                    round_whole("orig_upb").alias("orig_upb")))


def _first_rows(rows: DataFrame) -> DataFrame:
    return rows.select("loan_id", "act_month", F.year("act_month").alias("act_year"),
                       parse_month("orig_date").alias("orig_dated"), round_whole("orig_upb").alias("orig_upb"))


def start_extracts(store: PartStore, panel: DataFrame) -> None:
    """Take both extracts, and the rows behind them, from a panel."""
    events = materialize(_event_rows(panel))
    firsts = materialize(_first_rows(earliest_rows(panel).withColumnRenamed("first_period", "act_month")))
    store.replace("event_rows", EVENT_ROWS, "act_year", None, events)
    store.replace("first_rows", FIRST_ROWS, "act_year", None, firsts)
    _change_extract(store, "repurchases", REPURCHASES, None, events)
    _change_extract(store, "originations", ORIGINATIONS, None, firsts)
    store.commit()


def apply_delivery(store: PartStore, lines: DataFrame) -> None:
    """Bring both extracts up to date with delivered lines; lines that are known already change nothing."""
    records = materialize(latest_records(parse_lines(lines)).select(
        *LOAN_MONTH, F.year("act_month").alias("act_year"), "delivered_at", "line_id", "act_period", "zero_bal_code",
        "seller", "orig_date", "last_upb", "orig_upb"))
    years = {str(row.act_year) for row in records.select("act_year").distinct().collect()}
    newer = materialize(newer_records(records, store.read("versions", VERSIONS, years)))
    if newer.isEmpty():
        return
    keys = newer.select(*LOAN_MONTH, "act_year")
    store.replace("versions", VERSIONS, "act_year", newer.where("restates").select(*keys.columns), newer, LOAN_MONTH)

    old = store.read("event_rows", EVENT_ROWS, years)
    gone = materialize(old.join(keys, same_keys(old, keys, LOAN_MONTH), "left_semi"))
    new = materialize(_event_rows(newer))
    store.replace("event_rows", EVENT_ROWS, "act_year", gone.select(*keys.columns).distinct(), new, LOAN_MONTH)
    _change_extract(store, "repurchases", REPURCHASES, gone, new)

    # A delivered month counts for originations if the loan has no earlier one.
    earliest = (newer.where("loan_id IS NOT NULL").groupBy("loan_id").agg(
        F.min(F.struct("act_month", "orig_date", "orig_upb")).alias("row")).select("loan_id", "row.*"))
    known = store.read("first_rows", FIRST_ROWS)
    since = known.groupBy("loan_id").agg(F.min("act_month").alias("since"))
    new = materialize(_first_rows(earliest.join(since, "loan_id", "left").where("since IS NULL OR act_month <= since")))
    gone = materialize(known.join(new.select("loan_id"), "loan_id", "left_semi").select(*FIRST_ROWS.names))
    store.replace("first_rows", FIRST_ROWS, "act_year", gone.select("loan_id", "act_year").distinct(), new, ["loan_id"])
    _change_extract(store, "originations", ORIGINATIONS, gone, new)
    store.commit()


def update_report_extracts(panel: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Both extracts after the delivered lines, from the store under ``root``.

    The first run takes them from ``panel``; later ones go on from what is
    stored.  One row per group: ``extract`` says which extract it belongs to.
    """
    store = PartStore(panel.sparkSession, root)
    if not store.parts("repurchases"):
        start_extracts(store, panel)
    apply_delivery(store, lines)

    def total(value: str):
        return F.when(F.col(f"n_{value}") > 0, F.col(value)).alias(value)

    def nothing(name: str, kind: str):
        return F.lit(None).cast(kind).alias(name)

    repurchases = store.read("repurchases", REPURCHASES).select(
        F.lit("repurchases").alias("extract"), "seller", "orig_dated", F.col("act_month").alias("repurchase_period"),
        "loan_count", total("repurchase_upb"), total("orig_upb"))
    originations = store.read("originations", ORIGINATIONS).select(
        F.lit("originations").alias("extract"), nothing("seller", "string"), "orig_dated",
        nothing("repurchase_period", "date"), "loan_count", nothing("repurchase_upb", "bigint"), total("orig_upb"))
    return repurchases.unionByName(originations)

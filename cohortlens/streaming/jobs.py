"""Streaming ingest and running counts over delivered lines.

Deliveries land as files in a landing folder, read with Spark's file stream
source.  Parsing and validation are the batch expressions of
:mod:`cohortlens.sources.lines`, so streaming and batch loads agree line for
line.  State lives in the streaming checkpoint (configure the RocksDB state
store provider for large state), and keys are 32-byte SHA-256 digests of the
line text rather than the text itself.

Every job is built so its final result does not depend on batch boundaries,
arrival order or restarts: appends are committed once per batch, counts
de-duplicate by text before counting, and "first copy" or "latest record"
choices are aggregates (min or max of an ordered struct).  The results of
grouped streams are read from their state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import parse_month, quarter_key
from cohortlens.functions.duck import month_sql, quarter_sql
from cohortlens.operators.delivery import RECORD_COLUMNS, VALID_RECORDS_SQL
from cohortlens.operators.extracts import REPURCHASE_CODE
from cohortlens.session import materialize
from cohortlens.sources.layout import CORE_COLUMNS, PANEL_COLUMNS, PANEL_LAYOUT
from cohortlens.sources.lines import invalid_lines, parse_lines, valid_records
from cohortlens.sources.published import file_system
from cohortlens.streaming.batchlog import commit_batch, read_batches

LINES_SCHEMA = ("line_id bigint, archive_name string, member_name string, line_no int, "
                "delivered_at timestamp, line string")


def stage_lines(lines: DataFrame, landing_dir: str, files: int | None = None) -> None:
    """Add the lines that a landing folder lacks, one archive after another as they arrived.

    Each archive becomes new files, ``files`` of them or as many as its input
    has partitions, which is how a file stream source sees it arrive.  Lines
    whose ``line_id`` the folder already has are taken as landed.
    """
    spark = lines.sparkSession
    rows = lines.select(*[c.split()[0] for c in LINES_SCHEMA.split(", ")])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        landed = materialize(spark.read.schema(LINES_SCHEMA).parquet(landing_dir).select("line_id").distinct())
        rows = rows.join(landed, "line_id", "left_anti").select(*rows.columns)
    archives = rows.groupBy("archive_name").agg(F.min("delivered_at").alias("first")).orderBy("first").collect()
    for archive in archives:
        delivery = rows.where(F.col("archive_name").eqNullSafe(archive.archive_name))
        (delivery.repartition(files) if files else delivery).write.mode("append").parquet(landing_dir)


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines as a stream; a micro-batch takes as many files as the cluster has cores."""
    files_per_batch = files_per_batch or max(2, spark.sparkContext.defaultParallelism)
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _digest(c: str = "line"):
    return F.unhex(F.sha2(F.col(c), 256))


def _keep_state(frame: DataFrame, out_dir: str, state_partitions: int | None = None) -> StreamingQuery:
    """Run a grouped stream to the end of the available input; its result is the state in the checkpoint.

    Nothing else is written, so there are no outdated updates to read later.
    ``state_partitions`` fixes the number of state partitions.  It is recorded
    in the checkpoint when the stream first starts and cannot change
    afterwards, so it is chosen here rather than inherited from whatever the
    session's shuffle setting happens to be.
    """
    spark = frame.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (frame.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", f"{out_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    return query


def _state(spark: SparkSession, out_dir: str, keys: str, value: str) -> DataFrame:
    """The grouping keys and the aggregate of a stream as of its last finished batch; empty before the first."""
    fs, state = file_system(spark, f"{out_dir}/_checkpoint/state")
    if not fs.exists(state):
        return spark.createDataFrame([], f"{keys}, {value}")
    return (spark.read.format("statestore").load(f"{out_dir}/_checkpoint")
            .select("key.*", F.col("value.*")).toDF(*T._parse_datatype_string(f"{keys}, {value}").names))


def ingest(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Append valid records (all 108 fields) to the panel and invalid lines to a quarantine."""
    parsed = parse_lines(stream)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "panel": valid_records(batch).select("line_id", *PANEL_COLUMNS),
            "quarantine": invalid_lines(batch).select(
                "line_id", "archive_name", "member_name", "line_no", "line", "reason", "field_count", "bad_field"),
        }

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            commit_batch(outputs(batch), out_dir, batch_id)
        finally:
            batch.unpersist()

    query = (parsed.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingested_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed panel rows: line_id and the core columns."""
    schema = ("line_id bigint, " + ", ".join(f"{c} {t}" for c, t in _core_types()))
    return read_batches(spark, out_dir, "panel", schema).select(*RECORD_COLUMNS)


def _core_types() -> list[tuple[str, str]]:
    types = dict(PANEL_LAYOUT)
    return [(c, types[c]) for c in CORE_COLUMNS]


def _repurchase_lines(stream: DataFrame) -> DataFrame:
    records = valid_records(parse_lines(stream))
    return (records.where(F.col("zero_bal_code") == F.lit(REPURCHASE_CODE))
            .withColumn("repurchase_quarter", quarter_key(parse_month("act_period")))
            .where(F.col("repurchase_quarter").isNotNull()))


def event_counts(stream: DataFrame, out_dir: str, by_seller: bool = False,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Running repurchase counts per quarter (and seller), counting each line text once."""
    keys = ["repurchase_quarter", "seller"] if by_seller else ["repurchase_quarter"]
    events = _repurchase_lines(stream)
    if by_seller:
        events = events.where(F.col("seller").isNotNull())
    distinct = events.select(*keys, _digest().alias("_digest")).dropDuplicates(["_digest"])
    counts = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("loan_count"))
    return _keep_state(counts, out_dir, state_partitions)


def current_counts(spark: SparkSession, out_dir: str, by_seller: bool = False) -> DataFrame:
    """The current count per key."""
    return _state(spark, out_dir, "repurchase_quarter date" + (", seller string" if by_seller else ""), "loan_count bigint")


def dedupe_lines(stream: DataFrame, out_dir: str, state_partitions: int | None = None) -> StreamingQuery:
    """Track, per distinct non-empty text, its earliest copy (delivery time, then line id)."""
    firsts = (stream.where(F.col("line") != F.lit(""))
              .groupBy(_digest().alias("_digest"))
              .agg(F.min(F.struct("delivered_at", "line_id")).alias("first")))
    return _keep_state(firsts, out_dir, state_partitions)


def deduped_lines(spark: SparkSession, out_dir: str, landing_dir: str) -> DataFrame:
    """One row per distinct text: the earliest copy, joined back to the landed lines."""
    firsts = _state(spark, out_dir, "_digest binary", "first struct<delivered_at: timestamp, line_id: bigint>")
    winners = firsts.select("first.line_id")
    landed = spark.read.schema(LINES_SCHEMA).parquet(landing_dir)
    return landed.join(winners, "line_id", "left_semi")


def loan_latest_status(stream: DataFrame, out_dir: str, state_partitions: int | None = None) -> StreamingQuery:
    """Track each loan's latest record: latest month, then delivery time, then line id."""
    records = (valid_records(parse_lines(stream))
               .withColumn("act_month", parse_month("act_period"))
               .where(F.col("act_month").isNotNull()))
    latest = records.groupBy("loan_id").agg(F.max(F.struct(
        "act_month", "delivered_at", "line_id", "dlq_status", "current_upb", "zero_bal_code")).alias("s"))
    return _keep_state(latest, out_dir, state_partitions)


def latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loan with its latest status."""
    latest = _state(spark, out_dir, "loan_id string",
                    "s struct<act_month: date, delivered_at: timestamp, line_id: bigint, "
                    "dlq_status: string, current_upb: decimal(18,2), zero_bal_code: string>")
    return latest.select("loan_id", "s.act_month", "s.dlq_status", "s.current_upb", "s.zero_bal_code", "s.line_id")


_VALID = f"({VALID_RECORDS_SQL})"

# Reference statement of stream_event_counts: distinct repurchase line texts per quarter.
STREAM_EVENT_COUNTS_SQL = f"""
SELECT {quarter_sql(month_sql('act_period'))} AS repurchase_quarter, CAST(count(DISTINCT line) AS BIGINT) AS loan_count
FROM {_VALID} WHERE zero_bal_code = '06' AND {month_sql('act_period')} IS NOT NULL GROUP BY 1"""

# Reference statement of stream_seller_counts.
STREAM_SELLER_COUNTS_SQL = f"""
SELECT {quarter_sql(month_sql('act_period'))} AS repurchase_quarter, seller,
  CAST(count(DISTINCT line) AS BIGINT) AS loan_count
FROM {_VALID} WHERE zero_bal_code = '06' AND {month_sql('act_period')} IS NOT NULL AND seller IS NOT NULL
GROUP BY 1, 2"""

# Reference statement of stream_dedupe_lines.
STREAM_DEDUPE_LINES_SQL = """
SELECT line_id, archive_name, member_name, line_no, delivered_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY delivered_at, line_id) AS n
  FROM perf_lines WHERE line <> '') WHERE n = 1"""

# Reference statement of stream_loan_latest_status.
STREAM_LOAN_LATEST_STATUS_SQL = f"""
SELECT loan_id, act_month, dlq_status, current_upb, zero_bal_code, line_id FROM (
  SELECT *, {month_sql('act_period')} AS act_month,
    row_number() OVER (PARTITION BY loan_id ORDER BY {month_sql('act_period')} DESC, delivered_at DESC, line_id DESC) AS n
  FROM {_VALID} WHERE {month_sql('act_period')} IS NOT NULL) WHERE n = 1"""

"""Checks and merges of delivered raw lines against the loaded panel.

Deliveries are small next to the panel (a few months against decades), but
nothing here assumes a size: joins against the panel are plain equi-joins on
(loan, month) that adaptive execution may turn into broadcasts after
measuring the delivered side, and the per-line work is column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import months_between_dates, parse_month
from cohortlens.functions.duck import month_sql
from cohortlens.session import materialize
from cohortlens.sources.layout import CORE_COLUMNS, PANEL_COLUMNS, PANEL_LAYOUT
from cohortlens.sources.lines import REASON_BAD_NUMBER, REASON_EMPTY, REASON_FIELD_COUNT, invalid_lines, valid_records
from cohortlens.sources.parts import same_keys

#: Restated loan-months that are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000

RECORD_COLUMNS = ["line_id", *CORE_COLUMNS]
LOAN_MONTH = ["loan_id", "act_month"]


def quarantine_bad_lines(parsed: DataFrame) -> DataFrame:
    """Every invalid line with its first failing reason."""
    return invalid_lines(parsed).select(
        "line_id", "archive_name", "member_name", "line_no", "reason", "field_count", "bad_field")


def delivery_validation_summary(parsed: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid lines and invalid lines by reason."""
    reason = F.col("reason")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return parsed.groupBy("archive_name", "member_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(reason.isNull()).alias("valid"),
        count_if(reason == REASON_EMPTY).alias("empty"),
        count_if(reason == REASON_FIELD_COUNT).alias("field_count"),
        count_if(reason == REASON_BAD_NUMBER).alias("bad_number"),
        F.min("delivered_at").alias("first_delivered"),
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once, with their line ids.

    Lines are grouped by the SHA-256 digest of their exact text, so the
    shuffle carries 32 bytes per line instead of the text itself.
    """
    keyed = lines.where(F.col("line") != F.lit("")).select(
        F.unhex(F.sha2(F.col("line"), 256)).alias("_digest"), "line_id", "archive_name")
    grouped = keyed.groupBy("_digest").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
        F.count_distinct("archive_name").alias("archives"),
    )
    return grouped.where(F.col("copies") > 1).drop("_digest")


def dated_records(parsed: DataFrame) -> DataFrame:
    """Valid records with their parsed reporting month as ``act_month``."""
    return valid_records(parsed).withColumn("act_month", parse_month("act_period")).where(
        F.col("act_month").isNotNull())


def late_delivery_report(parsed: DataFrame) -> DataFrame:
    """Records whose month is older than a month already delivered earlier.

    The latest month per delivery time is a small aggregate; its running
    maximum over strictly earlier delivery times is then joined back.
    """
    records = dated_records(parsed)
    per_time = records.groupBy("delivered_at").agg(F.max("act_month").alias("_latest"))
    earlier = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_time.select("delivered_at", F.max("_latest").over(earlier).alias("_seen"))
    joined = records.join(seen, "delivered_at")
    return joined.where(F.col("act_month") < F.col("_seen")).select(
        "line_id", "loan_id", "act_month", "delivered_at",
        months_between_dates("_seen", "act_month").alias("months_late"),
    )


def panel_keys_matching(panel: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct (loan_id, _month) keys present both in the panel and in ``delivered``.

    Only the two key columns of the panel take part, so the join that finds
    the (few) restated loan-months shuffles narrow keys, never full rows.
    The keys are written and counted: up to :data:`BROADCAST_KEYS` they go to
    every task, so the full-width panel stays where it is read.
    """
    keys = (panel.select("loan_id", parse_month("act_period").alias("_month"))
            .where(F.col("loan_id").isNotNull() & F.col("_month").isNotNull()))
    matched = materialize(keys.join(delivered, ["loan_id", "_month"], "left_semi").distinct())
    return F.broadcast(matched) if matched.count() <= BROADCAST_KEYS else matched


def restatement_changes(panel: DataFrame, parsed: DataFrame) -> DataFrame:
    """Delivered records that restate a panel loan-month, with changed columns.

    A column is changed when the record differs from at least one matching
    panel row (NULL equals NULL); ``act_period`` is compared as a month, so
    it never differs.  Columns are listed in layout order.

    The restated loan-months are found first on narrow (loan, month) keys;
    the panel rows under them (few: restatements are a small share of a
    delivery) are then picked out by a semi-join on that small key set and
    only they, with all their columns, meet the full records.
    """
    records = materialize(dated_records(parsed).select("line_id", "act_month", *[
        F.col(c).alias(f"r_{c}") for c in PANEL_COLUMNS]))
    delivered = records.select(F.col("r_loan_id").alias("loan_id"), F.col("act_month").alias("_month")).distinct()
    matched = panel_keys_matching(panel, delivered)
    keyed_panel = (panel.select(*PANEL_COLUMNS).withColumn("_month", parse_month("act_period"))
                   .join(matched, ["loan_id", "_month"], "left_semi"))
    joined = records.join(
        keyed_panel,
        (F.col("r_loan_id") == F.col("loan_id")) & (F.col("act_month") == F.col("_month")),
    )
    compared = [c for c in PANEL_COLUMNS if c != "act_period"]
    flags = [F.max(F.when(~F.col(f"r_{c}").eqNullSafe(F.col(c)), 1)).alias(f"d_{c}") for c in compared]
    agg = joined.groupBy("line_id", F.col("r_loan_id").alias("loan_id"), "act_month").agg(
        F.count(F.lit(1)).alias("panel_rows"), *flags)
    names = F.array(*[F.when(F.col(f"d_{c}") == 1, F.lit(c)) for c in compared])
    return agg.select(
        "line_id", "loan_id", "act_month", "panel_rows",
        F.filter(names, lambda x: x.isNotNull()).alias("changed"),
    )


def latest_records(parsed: DataFrame) -> DataFrame:
    """Per (loan_id, reporting month): the latest delivered record (then largest line id)."""
    w = Window.partitionBy("loan_id", "act_month").orderBy(F.desc("delivered_at"), F.desc("line_id"))
    return (dated_records(parsed).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_n"))


def upsert_panel(panel: DataFrame, parsed: DataFrame) -> DataFrame:
    """The panel with each delivered loan-month replaced by its latest record.

    Panel rows whose (loan_id, month) has no delivered record are kept as
    they are, repeats and unparseable months included, with a NULL
    ``line_id`` and ``delivered_at``.  Running the merge twice gives the same
    rows as once.  The replaced loan-months are found on narrow keys first, so
    the full-width panel only meets that small key set (new months match
    nothing).
    """
    kept = materialize(latest_records(parsed))
    delivered = kept.select("loan_id", F.col("act_month").alias("_month"))
    replaced = panel_keys_matching(panel, delivered)
    base = panel.select(*PANEL_COLUMNS)
    untouched = base.join(replaced, (base["loan_id"] == replaced["loan_id"])
                          & (parse_month(base["act_period"]) == replaced["_month"]), "left_anti")
    old = untouched.select(F.lit(None).cast("bigint").alias("line_id"),
                           F.lit(None).cast("timestamp").alias("delivered_at"), *PANEL_COLUMNS)
    new = kept.select("line_id", "delivered_at", *PANEL_COLUMNS)
    return old.unionByName(new)


def newer_records(records: DataFrame, held: DataFrame) -> DataFrame:
    """Records newer than every version that ``held`` has of their loan-month.

    Newer means a later ``delivered_at``, then a larger ``line_id``; rows of
    ``held`` without them are older than any record.  Adds ``restates``: whether
    ``held`` has the loan-month at all.  Only its keys and versions are read,
    and only those of restated loan-months meet the records.
    """
    version = F.struct("delivered_at", "line_id")
    delivered = records.select(*LOAN_MONTH)
    known = materialize(held.join(delivered, same_keys(held, delivered, LOAN_MONTH), "left_semi")
                        .groupBy(*LOAN_MONTH).agg(F.max(version).alias("newest")))
    known = F.broadcast(known) if known.count() <= BROADCAST_KEYS else known
    compared = records.join(known, same_keys(records, known, LOAN_MONTH), "left")
    return (compared.where(F.col("newest").isNull() | F.col("newest.delivered_at").isNull() | (
                F.struct(records["delivered_at"], records["line_id"]) > F.col("newest")))
            .select(*[records[name] for name in records.columns], F.col("newest").isNotNull().alias("restates")))


def _sql_record_fields() -> str:
    text = "(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END)"
    checks = []
    typed = []
    for pos, (name, type_name) in enumerate(PANEL_LAYOUT, start=1):
        f = f"f[{pos}]"
        if type_name == "int":
            ok = f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL))"
            sql_type = "INTEGER"
        elif type_name.startswith("decimal"):
            p, s = type_name[8:-1].split(",")
            sql_type = f"DECIMAL({p},{s})"
            ok = (f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+(\\.[0-9]{{1,{s}}})?') "
                  f"AND TRY_CAST({f} AS {sql_type}) IS NOT NULL))")
        else:
            sql_type = "VARCHAR"
            ok = None
        if ok:
            checks.append(f"CASE WHEN NOT {ok} THEN {pos} END")
        typed.append(f"CAST(nullif({f}, '') AS {sql_type}) AS {name}")
    return text, ", ".join(checks), ", ".join(typed)


_TEXT, _CHECKS, _TYPED = _sql_record_fields()

# DuckDB statement of line validation: every perf_lines row with reason, field_count, bad_field.
PARSED_LINES_SQL = f"""
WITH t AS (SELECT *, {_TEXT} AS txt FROM perf_lines),
s AS (SELECT *, string_split(txt, '|') AS f FROM t),
c AS (
  SELECT *, CAST(len(f) AS INTEGER) AS field_count,
    CASE WHEN txt <> '' AND len(f) = 108 THEN least({_CHECKS}) END AS bad_field
  FROM s
)
SELECT *, CASE WHEN txt = '' THEN 'empty' WHEN field_count <> 108 THEN 'field_count'
               WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
FROM c"""

# DuckDB statement of the typed valid records (all 108 columns plus line metadata).
VALID_RECORDS_SQL = f"""
SELECT line_id, archive_name, member_name, line_no, delivered_at, line, {_TYPED}
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"""

# Reference statement of quarantine_bad_lines.
QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, archive_name, member_name, line_no, reason, field_count, CAST(bad_field AS INTEGER) AS bad_field
FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"""

# Reference statement of load_panel_from_lines (the loaded rows read back).
LOAD_PANEL_FROM_LINES_SQL = f"SELECT {', '.join(RECORD_COLUMNS)} FROM ({VALID_RECORDS_SQL})"

# Reference statement of delivery_validation_summary.
DELIVERY_VALIDATION_SUMMARY_SQL = f"""
SELECT archive_name, member_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE reason = 'empty') AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE reason = 'field_count') AS BIGINT) AS field_count,
  CAST(count(*) FILTER (WHERE reason = 'bad_number') AS BIGINT) AS bad_number,
  min(delivered_at) AS first_delivered
FROM ({PARSED_LINES_SQL}) GROUP BY archive_name, member_name"""

# Reference statement of duplicate_lines_report.
DUPLICATE_LINES_REPORT_SQL = """
SELECT min(line_id) AS first_line_id, CAST(count(*) AS BIGINT) AS copies, list(line_id ORDER BY line_id) AS line_ids,
  CAST(count(DISTINCT archive_name) AS BIGINT) AS archives
FROM perf_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1"""

_DATED = f"SELECT *, {month_sql('act_period')} AS act_month FROM ({VALID_RECORDS_SQL}) WHERE {month_sql('act_period')} IS NOT NULL"

# Reference statement of late_delivery_report.
LATE_DELIVERY_REPORT_SQL = f"""
WITH r AS ({_DATED}),
t AS (SELECT delivered_at, max(act_month) AS latest FROM r GROUP BY delivered_at)
SELECT r.line_id, r.loan_id, r.act_month, r.delivered_at,
  CAST((year(s.seen) * 12 + month(s.seen)) - (year(r.act_month) * 12 + month(r.act_month)) AS INTEGER) AS months_late
FROM r JOIN (SELECT t1.delivered_at, (SELECT max(latest) FROM t t2 WHERE t2.delivered_at < t1.delivered_at) AS seen
             FROM t t1) s ON r.delivered_at = s.delivered_at
WHERE r.act_month < s.seen"""

_COMPARED = [c for c in PANEL_COLUMNS if c != "act_period"]

# Reference statement of restatement_changes.
RESTATEMENT_CHANGES_SQL = f"""
WITH r AS ({_DATED}),
p AS (SELECT *, {month_sql('act_period')} AS pm FROM loan_perf),
j AS (
  SELECT r.line_id, r.loan_id, r.act_month,
    {', '.join(f"CASE WHEN r.{c} IS DISTINCT FROM p.{c} THEN 1 END AS d_{c}" for c in _COMPARED)}
  FROM r JOIN p ON r.loan_id = p.loan_id AND r.act_month = p.pm
), a AS (
  SELECT line_id, loan_id, act_month, CAST(count(*) AS BIGINT) AS panel_rows,
    {', '.join(f"max(d_{c}) AS d_{c}" for c in _COMPARED)}
  FROM j GROUP BY line_id, loan_id, act_month
)
SELECT line_id, loan_id, act_month, panel_rows,
  list_filter([{', '.join(f"CASE WHEN d_{c} = 1 THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed
FROM a"""

# Reference statement of upsert_panel_deliveries.
UPSERT_PANEL_DELIVERIES_SQL = f"""
WITH r AS ({_DATED}),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, act_month
                                ORDER BY delivered_at DESC, line_id DESC) AS n FROM r) WHERE n = 1),
p AS (SELECT *, {month_sql('act_period')} AS pm FROM loan_perf)
SELECT CAST(NULL AS BIGINT) AS line_id, {', '.join(f'p.{c}' for c in CORE_COLUMNS)}
FROM p ANTI JOIN k ON p.loan_id = k.loan_id AND p.pm = k.act_month
UNION ALL
SELECT line_id, {', '.join(CORE_COLUMNS)} FROM k"""

# Reference statement of load_panel_from_archives: the member lines of each
# archive are the delivered lines of that archive and member, so the loaded
# rows are the valid delivered records keyed by archive, member and line.
LOAD_PANEL_FROM_ARCHIVES_SQL = f"""
SELECT archive_name, member_name, line_no, {', '.join(CORE_COLUMNS)} FROM ({VALID_RECORDS_SQL})"""

# Reference statement of archive_manifest, from the same delivered lines.
ARCHIVE_MANIFEST_SQL = """
WITH m AS (
  SELECT archive_name, member_name, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes,
    CAST(count(*) AS BIGINT) AS line_count, CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS empty_lines
  FROM perf_lines GROUP BY archive_name, member_name
)
SELECT a.archive_id, a.archive_name, a.delivered_at, m.member_name, m.bytes, m.line_count, m.empty_lines
FROM perf_archives a JOIN m ON a.archive_name = m.archive_name"""

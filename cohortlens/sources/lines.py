"""Parse and validate raw delivered lines into the typed panel layout.

A raw line is one headerless record of 108 fields separated by ``|``.
Quotes are ordinary characters and an empty field is NULL.  One trailing
carriage return is removed first.  A line is valid when it is non-empty, has
exactly 108 fields, and every non-empty numeric field converts exactly:

* ``int`` fields: an optional minus and digits, within the int range;
* ``decimal(p, s)`` fields: an optional minus, digits and up to ``s``
  decimals, with a value that fits the precision.

Invalid lines carry the first failing reason (``empty``, ``field_count`` or
``bad_number``), the field count and, for ``bad_number``, the position of the
first bad field.  Everything is built from column expressions, so parsing
runs in generated JVM code on the executors; month texts are not checked here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.layout import PANEL_LAYOUT, spark_type

FIELD_COUNT = len(PANEL_LAYOUT)
REASON_EMPTY = "empty"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


def record_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def _number_ok(field: Column, type_name: str) -> Column:
    if type_name == "int":
        shape = "^-?[0-9]+\\z"
    else:
        scale = int(type_name[:-1].split(",")[1])
        shape = f"^-?[0-9]+(\\.[0-9]{{1,{scale}}})?\\z" if scale else "^-?[0-9]+\\z"
    converts = field.rlike(shape) & field.try_cast(spark_type(type_name)).isNotNull()
    return (field == F.lit("")) | converts


def parse_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add validation columns and the 108 typed fields to a DataFrame of lines.

    Adds ``reason`` (NULL for a valid line), ``field_count``, ``bad_field``
    and one column per layout field, typed.  The typed fields are only
    meaningful on valid lines (select them through :func:`valid_records`);
    keeping them free of the validity test keeps every downstream expression
    small.  The input's other columns are kept.
    """
    text = record_text(F.col(line_col))
    # The split array is produced by a generator (one element in, one row
    # out).  Filters on validity then read the array itself: without this,
    # pushing ``reason IS NULL`` below the projection would re-split the line
    # once for every field check.
    staged = df.select("*", F.explode(F.array(F.split(text, "\\|", -1))).alias("_fields"))
    fields = F.col("_fields")
    staged = staged.withColumn("_empty", (F.size(fields) == 1) & (F.get(fields, 0) == F.lit("")))
    width_ok = F.size(fields) == F.lit(FIELD_COUNT)
    failing = [
        F.when(~_number_ok(F.get(fields, pos - 1), type_name), F.lit(pos))
        for pos, (_, type_name) in enumerate(PANEL_LAYOUT, start=1)
        if type_name != "string"
    ]
    bad_field = F.when(width_ok & ~F.col("_empty"), F.least(*failing))
    staged = staged.withColumns({
        "field_count": F.size(fields),
        "bad_field": bad_field,
    })
    reason = (
        F.when(F.col("_empty"), F.lit(REASON_EMPTY))
        .when(~width_ok, F.lit(REASON_FIELD_COUNT))
        .when(F.col("bad_field").isNotNull(), F.lit(REASON_BAD_NUMBER))
    )
    staged = staged.withColumn("reason", reason)
    typed = {
        name: F.nullif(F.get(fields, pos), F.lit("")).try_cast(spark_type(type_name))
        for pos, (name, type_name) in enumerate(PANEL_LAYOUT)
    }
    return staged.withColumns(typed).drop("_fields", "_empty")


def valid_records(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that load."""
    return parsed.where(F.col("reason").isNull())


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_lines` that fail validation."""
    return parsed.where(F.col("reason").isNotNull())

"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``loan_perf`` (the loaded panel), ``perf_lines`` (raw delivered lines) and
``perf_archives`` (the same deliveries as ZIP files).  Reads are lazy; each
operator selects only the columns it needs, which Spark pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded monthly panel, 108 typed columns."""
    return read_table(spark, base_dir, "loan_perf")


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw delivered lines with their delivery metadata."""
    return read_table(spark, base_dir, "perf_lines")


def archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered ZIP archives as binary payloads."""
    return read_table(spark, base_dir, "perf_archives")

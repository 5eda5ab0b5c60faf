"""Versioned table publishing: replace a table as a whole, atomically.

A Parquet overwrite deletes the old files before the new ones are complete,
so a failed load can leave an empty or partial table.  Instead every write
goes to a new version folder under the table root, and only after the write
has succeeded is a small commit marker created in ``_commits``.  Readers take
the newest committed version, so a failed or stopped run leaves the previous
version readable, and a rerun publishes an identical new version.  Markers
are created with a single file create, which is atomic on HDFS and object
stores alike.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(df: DataFrame, table_root: str, partition_by: Sequence[str] = (),
            fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of the table and commit it; return its folder."""
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    target = f"{table_root.rstrip('/')}/v-{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    fs, marker = file_system(spark, f"{table_root.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return target


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version, or None when nothing is committed."""
    fs, commits = file_system(spark, f"{table_root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    if not names:
        return None
    return f"{table_root.rstrip('/')}/v-{max(names)}"


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed version of a published table."""
    folder = current_version(spark, table_root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(folder)


def register_table(spark: SparkSession, name: str, table_root: str, schema=None, source: str = "parquet",
                   part: str = "", **options: str) -> DataFrame:
    """Point catalog table ``name`` at the newest committed version of a table, or at one ``part`` folder of it.

    The old definition is dropped and a new one created over the committed
    folder (the data itself is not touched), so SQL users see the replacement
    as a whole.
    """
    folder = current_version(spark, table_root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=f"{folder}/{part}".rstrip("/"), source=source, schema=schema, **options)

"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cohortlens
from cohortlens.session import run_dir

#: White space that separates words: space and the controls tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it from there.

    Later steps then depend on files that every executor can read, not on
    shuffle data of executors that may be lost.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sha256_text(column):
    """Lowercase hexadecimal SHA-256 of a string or binary column."""
    return F.sha2(column.cast("binary"), 256)


_served: set[str] = set()

#: Texts that a Python worker gets at once.  Spark's own limit of 10,000 takes hundreds of MB of long texts.
BATCH_SETTING, BATCH_ROWS, SPARK_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000", "10000"


def serve_package(spark: SparkSession) -> None:
    """Let the Python workers of this application import the package, and hand them small batches.

    Call it before building a function for the workers: the function carries
    the list of files that it needs.  Spark's own file server hands the package
    out, once per application; one that came as an archive is with the workers
    already.  A batch size that the session sets itself stays.
    """
    if spark.conf.get(BATCH_SETTING, SPARK_BATCH_ROWS) == SPARK_BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    source, application = Path(cohortlens.__file__).parent, spark.sparkContext.applicationId
    if application not in _served and source.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='cohortlens-code-')}/cohortlens", "zip",
                                      source.parent, source.name)
        spark.sparkContext.addPyFile(archive)
    _served.add(application)

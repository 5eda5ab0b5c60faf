"""Exactly-once output of micro-batches written with ``foreachBatch``.

Each micro-batch is written to its own new folder and then committed with a
marker named after the batch id.  If a batch is replayed after a failure
(Structured Streaming re-runs the last uncommitted batch with the same data),
the marker shows it was already written and the replay writes nothing, so no
rows repeat; a batch whose write failed has no marker and is ignored by
readers.  Readers union the committed folders, keeping the batch id so that
update-mode results can be reduced to the latest value per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.published import file_system

COMMITS = "_commits"


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    fs, commits = file_system(spark, f"{root}/{COMMITS}")
    if not fs.exists(commits):
        return {}
    chosen: dict[int, str] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(commits)):
        batch = int(name.split("-", 1)[0])
        chosen.setdefault(batch, name)
    return chosen


def commit_batch(outputs: dict[str, DataFrame], root: str, batch_id: int) -> bool:
    """Write each output of one micro-batch, then commit; False if already committed."""
    if not outputs:
        return False
    spark = next(iter(outputs.values())).sparkSession
    if batch_id in _committed(spark, root):
        return False
    name = f"{batch_id:012d}-{uuid.uuid4().hex}"
    for part, df in outputs.items():
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(f"{root}/data/{name}/{part}")
    fs, marker = file_system(spark, f"{root}/{COMMITS}/{name}")
    fs.create(marker, False).close()
    return True


def read_batches(spark: SparkSession, root: str, part: str, schema: T.StructType | str) -> DataFrame:
    """All committed rows of one output, with their ``_batch`` id."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    schema = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    folders = [f"{root}/data/{name}/{part}" for name in _committed(spark, root).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)

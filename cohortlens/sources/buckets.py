"""The panel laid out by loan, for jobs that look at each loan's whole history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def publish_by_loan(panel: DataFrame, table: str, root: str, buckets: int) -> DataFrame:
    """Write a panel into ``buckets`` by ``loan_id`` and make it the catalog table ``table``.

    All rows of a loan then lie in one file.  Jobs that group, join or rank by
    loan read them where they are, without a shuffle.  The table points at its
    new folder only once that is complete; older folders stay.
    """
    spark = panel.sparkSession
    version = uuid.uuid4().hex
    folder, staging = f"{root.rstrip('/')}/v-{version}", f"{table}_{version}"
    (panel.repartition(buckets, "loan_id").write.bucketBy(buckets, "loan_id").sortBy("loan_id")
     .option("path", folder).saveAsTable(staging))
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in panel.schema)
    spark.sql(f"DROP TABLE {staging}")  # only the name: the files belong to the folder
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (loan_id) SORTED BY (loan_id) "
              f"INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(table)

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.session import new_run_dir

# Bytes of rows that Spark hands to Python at once. Its own limit, 64 MB, is too
# much for several copies in each of an executor's workers.
BATCH_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to BATCH_BYTES where it has Spark's own
    limit, so that long texts don't fill an executor."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) in ("67108864b", "64MB"):
        spark.conf.set(name, str(BATCH_BYTES))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write a table once and go on from the files: what follows neither
    computes it again nor depends on executors that held parts of it."""
    small_batches(rows.sparkSession)
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

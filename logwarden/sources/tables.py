"""Batch and streaming readers for the raw log tables.

Each table is stored as Parquet named ``<name>.parquet`` inside a folder; the
folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw tables, used by streaming readers (a stream
# cannot infer its schema) and to keep batch reads stable.
SHIPPED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shipped_at", T.TimestampType()),
    T.StructField("agent", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "web_access": SHIPPED_SCHEMA,
    "db_log": SHIPPED_SCHEMA,
    "error_log": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "icmp_capture": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "icmp_json": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]),
    "tagged_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]),
    "payload_samples": T.StructType([
        T.StructField("query", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "attack_map": T.StructType([
        T.StructField("prediction", T.StringType()),
        T.StructField("technique_id", T.StringType()),
        T.StructField("technique_name", T.StringType()),
        T.StructField("tactics", T.StringType()),
        T.StructField("mitigations", T.StringType()),
        T.StructField("reference_url", T.StringType()),
    ]),
    "counter_resets": T.StructType([
        T.StructField("reset_id", T.LongType()),
        T.StructField("reset_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table in batch, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of new files.

    The table may be a file ``<name>.parquet``, a folder of that name with part
    files, or several of either (``<name>*.parquet``) after rotation. Files are
    picked up as they appear; progress is kept by the query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")

"""Readers for log files and labelled files.

Text files have no line numbers once split across tasks. ``read_log_lines``
recovers them: each split keeps its rows in file order, splits are ordered by
their start offset, and the 1-based number is a bucketed running count per
file (bucket = split), so one very large file is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.scan import keyed_running_count


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with file_path and 1-based line_no in file order."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    numbered = keyed_running_count(raw, ["file_path"], [F.col("_block"), F.col("_pos")], F.col("_block"),
                                   out="line_no")
    return numbered.drop("_block", "_pos")


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header and a declared schema; malformed rows skipped."""
    return (spark.read.schema(schema).option("header", True).option("mode", "DROPMALFORMED")
            .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8").csv(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a superset schema (records of different kinds share it)."""
    return spark.read.schema(schema).json(path)

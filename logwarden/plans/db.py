"""Database-log jobs: executed statements, screening and fragment splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import db
from logwarden.sources.tables import read_table

DB_TOPIC = "mysql-logs"


def db_statements(db_log: DataFrame) -> DataFrame:
    """Executed statements of the database topic: record_id, ts_text, ts,
    thread_id, sql_query."""
    return db.executed_statements(db_log.filter(F.col("topic") == DB_TOPIC))


def screen_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements with allow-list flag and scorer route."""
    stmts = db_statements(read_table(spark, base_dir, "db_log"))
    return db.screen_statements(stmts).select("record_id", "statement", "allowed", "route")


def split_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comma-separated statement fragments, stripped, empties dropped."""
    stmts = db_statements(read_table(spark, base_dir, "db_log"))
    return db.split_statements(stmts)


def parse_flat_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat ``TS statement`` lines of the executed statements parsed back."""
    stmts = db_statements(read_table(spark, base_dir, "db_log"))
    flat = stmts.select("record_id", db.flat_db_line(F.col("ts_text"), F.col("sql_query")).alias("flat"))
    return db.parse_flat_db(flat).select("record_id", "ts", "sql_query", "parse_ok")

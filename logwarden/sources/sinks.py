"""Writers for results: partitioned Parquet tables, JSON lines and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.timefmt import utc_date
from logwarden.session import new_run_dir


def write_alerts(alerts: DataFrame, path: str, time_col: str = "received_at",
                 mode: str = "append") -> None:
    """Alerts as Parquet partitioned by UTC date and event type, so reports on
    a day or a source read only their folders."""
    (alerts.withColumn("date", utc_date(F.col(time_col)))
     .write.mode(mode).partitionBy("date", "event_type").parquet(path))


def write_by_date(df: DataFrame, path: str, time_col: str = "ts", mode: str = "append") -> None:
    df.withColumn("date", utc_date(F.col(time_col))).write.mode(mode).partitionBy("date").parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON lines, nulls kept as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row and quoted fields, no index column."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_by_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """One folder per topic (``topic=<name>``)."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write rows that a job reads several times once, below the shared root,
    and go on from the files: compressed, and only the columns that are asked for."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

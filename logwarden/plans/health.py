"""Are the log sources still delivering? Counts, delays and silences per
shipping host and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.timefmt import MICROS_PER_SECOND, utc_floor
from logwarden.operators import db, web
from logwarden.operators.scan import with_neighbours
from logwarden.plans.db import DB_TOPIC
from logwarden.plans.ingest import web_records
from logwarden.sources.tables import read_table

HOST_HOUR = ["source", "agent", "hour"]
KEPT = ("agent", "shipped_at")


def least_covering(rows: DataFrame, keys: list[str], value: str, share: float, out: str) -> DataFrame:
    """Per key, the least ``value`` (an integer of microseconds) that at least
    ``share`` of the key's values don't exceed.

    The first count, by whole seconds, finds the second that holds it; only the
    distinct values within that second are then put in order, a million at most.
    """
    per_key = Window.partitionBy(*keys)
    up_to = lambda column: per_key.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = rows.withColumn("_second", F.floor(F.col(value) / F.lit(MICROS_PER_SECOND)))
    seconds = (values.groupBy(*keys, "_second").agg(F.count(F.lit(1)).alias("_n"))
               .withColumns({"_upto": F.sum("_n").over(up_to("_second")),
                             "_wanted": F.ceil(F.sum("_n").over(per_key) * F.lit(share).cast("decimal(9,6)"))})
               .where("_upto >= _wanted and _upto - _n < _wanted")
               .select(*keys, "_second", (F.col("_wanted") - F.col("_upto") + F.col("_n")).alias("_wanted")))
    return (values.join(seconds, [*keys, "_second"])
            .groupBy(*keys, "_wanted", value).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upto", F.sum("_n").over(up_to(value)))
            .where("_upto >= _wanted").groupBy(*keys).agg(F.min(value).alias(out)))


def source_health_of(received: DataFrame, accepted: DataFrame, share: float = 0.95) -> DataFrame:
    """Received records (source, agent, shipped_at) and accepted ones (also
    ts) per source, agent and UTC hour. ``silence`` is the longest wait that
    ended in the hour, whenever it began."""
    hour = utc_floor(F.col("shipped_at"), 3600)
    micros = F.unix_micros("shipped_at")
    waits = with_neighbours(received, ["source", "agent"], ["shipped_at"], utc_floor(F.col("shipped_at"), 60), ["shipped_at"])
    arrivals = (waits.withColumn("hour", hour).groupBy(*HOST_HOUR)
                .agg(F.count(F.lit(1)).alias("received"), (F.max(micros - F.unix_micros("before.shipped_at")) / MICROS_PER_SECOND).alias("silence")))
    taken = accepted.withColumns({"hour": hour, "delay": micros - F.unix_micros("ts")})
    delays = least_covering(taken.where("delay is not null"), HOST_HOUR, "delay", share, "_delay")
    return (arrivals.join(taken.groupBy(*HOST_HOUR).agg(F.count(F.lit(1)).alias("_accepted")), HOST_HOUR, "left")
            .join(delays, HOST_HOUR, "left")
            .select(*HOST_HOUR, "received", F.coalesce("_accepted", F.lit(0)).cast("long").alias("accepted"),
                    (F.col("_delay") / MICROS_PER_SECOND).alias("delay_p95"), "silence"))


def source_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records received and accepted, delivery delay and longest silence of
    the proxy and database logs, per shipping host and hour."""
    proxy, database = (read_table(spark, base_dir, t) for t in ("web_access", "db_log"))
    named = lambda rows, source, *more: rows.select(F.lit(source).alias("source"), *KEPT, *more)
    received = named(proxy, "web_access").unionByName(named(database, "db_log"))
    events = web.parse_access_loose(web_records(proxy), keep=KEPT)
    statements = db.executed_statements(database.where(F.col("topic") == DB_TOPIC), KEPT)
    return source_health_of(received, named(events, "web_access", "ts").unionByName(named(statements, "db_log", "ts")))

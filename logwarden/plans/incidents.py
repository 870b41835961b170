"""Attack incidents: the alerts of all detectors put together per attacker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.timefmt import MICROS_PER_SECOND
from logwarden.operators import web
from logwarden.operators.enrich import small_side
from logwarden.plans import icmp
from logwarden.sources.tables import read_table

GAP_SECONDS = 30 * 60
# Alerts are first put together by slices of time no longer than this, or than the gap.
SLICE_SECONDS = 60


def incidents(alerts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Alerts (ip, ts, prediction, technique_id) as incidents: an alert that
    comes at most the gap after its client's last one belongs to the same.

    Alerts of one slice of time can't be further apart than the gap, so each
    slice is aggregated as a whole, however busy its client is. The windows
    run over one row per client and slice.
    """
    width = max(1, min(gap_seconds, SLICE_SECONDS) * MICROS_PER_SECOND)
    slices = (alerts.groupBy("ip", F.floor(F.unix_micros("ts") / F.lit(width)).alias("_slice"))
              .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("alerts"),
                   F.collect_set("prediction").alias("predictions"), F.collect_set("technique_id").alias("technique_ids")))
    order = Window.partitionBy("ip").orderBy("_slice")
    apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order)) > gap_seconds * MICROS_PER_SECOND
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return (slices.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("_incident", F.sum("_new").over(order))
            .groupBy("ip", "_incident")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alerts").alias("alerts"),
                 union("predictions"), union("technique_ids")).drop("_incident"))


def all_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web events and packets whose prediction names an attack technique."""
    events = web.labelled_events_v2(web.parse_access_strict(read_table(spark, base_dir, "web_access")))
    scored = events.select("ip", "ts", web.web_label_name(F.col("label")).alias("prediction")).unionByName(
        icmp.flood_alerts(spark, base_dir).select(F.col("src_ip").alias("ip"), "ts", "prediction"))
    attacks = read_table(spark, base_dir, "attack_map").select("prediction", "technique_id")
    return scored.join(small_side(attacks), "prediction")


def attack_incidents(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Incidents per attacker from web and ICMP logs: when each began and
    ended, and which attack techniques it used."""
    return incidents(all_alerts(spark, base_dir), gap_seconds).select(
        "ip", "started", "ended", "alerts", "predictions", "technique_ids")

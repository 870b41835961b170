"""Web access-log jobs: parsing, labelling, bursts and per-client summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import utc_floor
from logwarden.operators import web
from logwarden.operators.enrich import small_side, technique_id
from logwarden.operators.scan import running_max_before
from logwarden.sources.sinks import kept
from logwarden.sources.tables import read_table


def parse_access_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed access events with valid times, typed (training parser)."""
    return web.parse_access_strict(read_table(spark, base_dir, "web_access"))


def build_web_labels_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First labelling scheme: burst minutes dropped, labels bypass 2 /
    suspicious status 1 / normal 0."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    return web.labelled_events_v1(events).select("record_id", "logs", "label")


def build_web_labels_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served labelling scheme: failed-login streak, then brute force 3 /
    suspicious status 1 / bypass 2 / normal 0."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    return web.labelled_events_v2(events).select("record_id", "ip", "logs", "count", "label")


def login_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ip, minute) with more than ten login hits."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    return web.login_bursts(events).select("ip", "minute", "n")


def web_attack_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled access events counted per client and attack class, with the
    technique of each class."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    labelled = web.labelled_events_v2(events)
    counts = (labelled.groupBy("ip", web.web_label_name(F.col("label")).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    out = technique_id(counts, read_table(spark, base_dir, "attack_map"))
    return out.select("ip", "prediction", "technique_id", "n")


def client_threat_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per client: events, longest failed-login streak, attack-class
    counts, login-burst minutes, first and last seen."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    labelled = web.labelled_events_v2(events)
    profile = labelled.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("count").alias("max_streak"),
        F.count_if(F.col("label") == 3).alias("brute_force"),
        F.count_if(F.col("label") == 1).alias("suspicious"),
        F.count_if(F.col("label") == 2).alias("bypass"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    bursts = web.login_bursts(events).groupBy("ip").agg(F.count(F.lit(1)).alias("_bursts"))
    return (profile.join(bursts, "ip", "left")
            .withColumn("burst_minutes", F.coalesce(F.col("_bursts"), F.lit(0)).cast("long"))
            .select("ip", "events", "max_streak", "brute_force", "suspicious", "bypass",
                    "burst_minutes", "first_seen", "last_seen"))


def late_events(events: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Arrival-order watermark: the newest event time among earlier arrivals
    minus ``delay``; an event older than it is late. Late events are only
    tagged, never dropped, so counters still see them. Needs ``shipped_at``
    (non-decreasing in record_id) for bucketing the global scan into
    one-second slices of arrival."""
    prior = running_max_before(events, [F.col("record_id")], utc_floor(F.col("shipped_at"), 1), "ts",
                               "_newest")
    return (prior.withColumn("watermark", F.col("_newest") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
            .withColumn("late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)))
            .drop("_newest"))


def late_event_policy(spark: SparkSession, base_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Access events tagged late when older than the arrival-order watermark."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"), keep=("shipped_at",))
    return late_events(events, delay_seconds).select("record_id", "ts", "watermark", "late")


def changed_labels(events: DataFrame) -> DataFrame:
    """Events whose label in arrival order (record_id) differs from that in
    event-time order. Only clients with an event that arrived after a newer
    one are scanned in both orders; all others have equal labels. Needs
    ``shipped_at``, non-decreasing in record_id."""
    arrival = utc_floor(F.col("shipped_at"), 60)
    newest = running_max_before(events.select("record_id", "ip", "ts", "shipped_at"), [F.col("record_id")], arrival, "ts", "_newest", ["ip"])
    disordered = newest.where(F.col("ts") < F.col("_newest")).select("ip").distinct()
    both = web.failed_login_streak(events.join(small_side(disordered), "ip", "left_semi"), out="final_count")
    both = web.failed_login_streak(both, order=("record_id",), bucket=arrival, out="live_count")
    label = lambda count: web.label_v2(F.col(count), F.col("status"), F.col("referrer"), F.col("url"))
    return both.withColumns({"live_label": label("live_count"), "final_label": label("final_count")}).where("live_label != final_label")


def correct_live_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections to the live brute-force labels once late records are in."""
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"), keep=("shipped_at",))
    # The scans read the events several times; they are parsed once.
    events = kept(events.select("record_id", "ip", "ts", "shipped_at", "status", "referrer", "url"), "access-events")
    return changed_labels(events).select("record_id", "ip", "ts", "live_count", "final_count", "live_label", "final_label")


def write_web_labels(spark: SparkSession, base_dir: str, out_dir: str, scheme: str = "v2") -> None:
    """Write a labelled training set as CSV with a header: ``logs, label``
    (first scheme) or ``logs, count, label`` (served scheme)."""
    from logwarden.sources.sinks import write_csv
    if scheme == "v1":
        write_csv(build_web_labels_v1(spark, base_dir).select("logs", "label"), out_dir)
    else:
        write_csv(build_web_labels_v2(spark, base_dir).select("logs", "count", "label"), out_dir)

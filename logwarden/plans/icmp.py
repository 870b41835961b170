"""ICMP jobs: capture parsing, trailing counts, flood rule and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timefmt import MICROS_PER_SECOND, parse_utc_datetime
from logwarden.operators import icmp, metrics
from logwarden.operators.enrich import technique_id
from logwarden.operators.scan import running_falls
from logwarden.operators.trailing import trailing_count, window_snapshot as snapshot
from logwarden.sources.tables import read_table

TRAILING_SECONDS = 60
# Lines of a capture file to a bucket of a scan in file order.
LINES_PER_BUCKET = 1 << 16


def parse_icmp_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Echo request/reply capture lines as typed packets with a parse flag."""
    capture = read_table(spark, base_dir, "icmp_capture").select("line_id", "line")
    return icmp.parse_icmp_capture(capture)


def capture_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed capture packets with a known time (input of the trailing counts)."""
    capture = read_table(spark, base_dir, "icmp_capture").select("line_id", "line")
    return (icmp.parse_icmp_capture(capture)
            .filter(F.col("parse_ok") & F.col("ts").isNotNull()))


def capture_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    packets = capture_packets(spark, base_dir)
    return trailing_count(packets, "src_ip", "ts", ["line_id"], F.col("type") == "request",
                          TRAILING_SECONDS)


def trailing_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per packet, its source's echo requests in the trailing 60 seconds."""
    return capture_trailing(spark, base_dir).select("line_id", "ts", "src_ip", "type", "count")


def window_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, its source's requests in the minute before the newest one."""
    requests = capture_packets(spark, base_dir).filter(F.col("type") == "request")
    return snapshot(requests, "src_ip", "ts", TRAILING_SECONDS).select("line_id", "src_ip", "count")


def flood_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per packet: trailing count, flood prediction and its technique."""
    counted = capture_trailing(spark, base_dir).withColumn(
        "prediction", icmp.flood_prediction(F.col("count")))
    out = technique_id(counted, read_table(spark, base_dir, "attack_map"))
    return out.select("line_id", "ts", "src_ip", "type", "count", "prediction", "technique_id")


def flood_alerts_undated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floods in capture files that carry only a time of day. Each fall in a
    file's times begins a new day, so a flood over midnight counts as one."""
    capture = read_table(spark, base_dir, "icmp_capture").select("line_id", "line", "file_path", "line_no")
    return undated_floods(icmp.parse_icmp_capture(capture)).select("line_id", "day", "time_of_day", "src_ip", "count", "prediction")


def undated_floods(packets: DataFrame) -> DataFrame:
    """Trailing counts and flood predictions of parsed packets without a date."""
    time = F.unix_micros(parse_utc_datetime(F.lit("1970-01-01"), F.col("time_of_day")))
    timed = packets.filter(F.col("parse_ok") & F.col("ts").isNull()).withColumn("_time", time).filter(F.col("_time").isNotNull())
    order = [F.col("line_no"), F.col("line_id")]
    days = running_falls(timed, ["file_path"], order, F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET)), "_time", "day")
    moment = F.timestamp_micros(F.col("day").cast("long") * F.lit(86_400 * MICROS_PER_SECOND) + F.col("_time"))
    placed = days.withColumns({"_moment": moment, "_source": F.struct("file_path", "src_ip")})
    counted = trailing_count(placed, "_source", "_moment", ["line_no", "line_id"], F.col("type") == "request", TRAILING_SECONDS)
    return counted.withColumn("prediction", icmp.flood_prediction(F.col("count"))).drop("_time", "_moment", "_source")


def flood_source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: requests, flood-flagged packets, peak count, flood period
    and number of hosts it targeted."""
    req = capture_trailing(spark, base_dir).filter(F.col("type") == "request")
    flood = F.col("count") >= icmp.FLOOD_THRESHOLD
    return req.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(flood).alias("flood_packets"),
        F.max("count").alias("max_count"),
        F.min(F.when(flood, F.col("ts"))).alias("first_flood"),
        F.max(F.when(flood, F.col("ts"))).alias("last_flood"),
        F.count_distinct("dst_host").alias("hosts"),
    )


def parse_packet_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled packet files as one row per packet object."""
    return icmp.parse_packet_json(read_table(spark, base_dir, "icmp_json")).select(
        "line_id", "pos", "ts", "src_ip", "dst_host", "type", "id", "seq", "length", "label",
        "file_name")


def packet_file_trailing(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    """Request packets of the ``prefix`` files with a time, and their trailing
    counts computed among themselves."""
    packets = (icmp.parse_packet_json(read_table(spark, base_dir, "icmp_json"))
               .filter(F.col("file_name").startswith(prefix))
               .filter((F.col("type") == "request") & F.col("ts").isNotNull()))
    return trailing_count(packets, "src_ip", "ts", ["line_id", "pos"], F.lit(True),
                          TRAILING_SECONDS)


def _validation_rule_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return (packet_file_trailing(spark, base_dir, "validation/")
            .filter(F.col("label").isNotNull())
            .select(F.col("label").alias("actual"),
                    icmp.flood_rule_label(F.col("count")).alias("predicted")))


def first_validation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest ten validation packets with trailing count and rule label."""
    rows = (packet_file_trailing(spark, base_dir, "validation/")
            .withColumn("rule_label", icmp.flood_rule_label(F.col("count"))))
    return (rows.orderBy("ts", "line_id", "pos").limit(10)
            .select("line_id", "pos", "ts", "src_ip", "count", "label", "rule_label"))


def flood_rule_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of validation packets where the 100-per-minute rule matches the label."""
    return metrics.accuracy(_validation_rule_rows(spark, base_dir)).select("n", "correct", "accuracy")


def flood_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support of the flood rule, with means."""
    return metrics.class_report(_validation_rule_rows(spark, base_dir), [0, 1])


def flood_rule_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled confusion matrix of the flood rule on validation packets."""
    return metrics.confusion(_validation_rule_rows(spark, base_dir), [0, 1])


def store_flood_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write flood alerts as Parquet partitioned by UTC date."""
    from logwarden.sources.sinks import write_by_date
    write_by_date(flood_alerts(spark, base_dir), out_dir)

"""Streaming jobs. Each reads raw tables as streams from a folder, keeps its
progress and what each client carries on in a checkpoint, and appends to tables in an output
folder. The ``*_job`` functions start the queries; the job functions named
after the results run them to completion on what is available and return the
resulting table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.timefmt import utc_date
from logwarden.models.common import load_model
from logwarden.models.flood import predict_flood
from logwarden.operators import icmp, web
from logwarden.operators.enrich import enrich_attack, technique_id
from logwarden.operators.tagged import decode_tagged, scoring_fields
from logwarden.plans.tagged import ALERT_COLUMNS
from logwarden.plans import flood_model, payload_models, web_models
from logwarden.plans.db import db_statements
from logwarden.plans.ingest import (ACCESS_EVENT_COLUMNS, PACKET_COLUMNS, STATEMENT_COLUMNS, access_events,
                                    capture_packets_with_sensor, tagged_db, tagged_icmp, tagged_web, web_records)
from logwarden.operators.db import flat_db_line
from logwarden.session import new_run_dir
from logwarden.sources.tables import read_table, stream_table
from logwarden.streaming.carry import arrival_watermark, run_scan, streaks, trailing
from logwarden.streaming.runner import await_all, run_append, run_tables


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoints"


# ---- ingest -----------------------------------------------------------------

def ingest_web_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                   max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Shipped proxy records to typed events, quarantine and flat lines; each
    micro-batch is parsed once."""
    records = stream_table(spark, source_dir, "web_access", max_files)
    ok = F.col("reason").isNull()
    tables = {
        "events": lambda b: b.filter(ok).select(*ACCESS_EVENT_COLUMNS),
        "quarantine": lambda b: b.filter(~ok).select("record_id", "reason"),
        "flat": lambda b: b.filter(ok).select("record_id", web.flat_web_line(b).alias("flat")),
    }
    return run_tables(records, out_dir, checkpoint, tables, available_now=available_now,
                      prepare=lambda b: web.parse_access_loose(web_records(b), keep_unmatched=True))


def ingest_db_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Database general-log records to executed statements and flat lines."""
    records = stream_table(spark, source_dir, "db_log", max_files)
    tables = {
        "statements": lambda b: b.select(*STATEMENT_COLUMNS),
        "flat": lambda b: b.select("record_id", flat_db_line(F.col("ts_text"), F.col("sql_query")).alias("flat")),
    }
    return run_tables(records, out_dir, checkpoint, tables, available_now=available_now, prepare=db_statements)


def ingest_icmp_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Capture lines to a packet table partitioned by date, and a quarantine
    of echo lines whose grammar fails."""
    lines = stream_table(spark, source_dir, "icmp_capture", max_files)
    tables = {
        "packets": lambda b: b.filter(F.col("parse_ok")).select(*PACKET_COLUMNS)
        .withColumn("date", utc_date(F.col("ts"))),
        "quarantine": lambda b: b.filter(~F.col("parse_ok")).select("line_id", F.lit("echo_grammar").alias("reason")),
    }
    return run_tables(lines, out_dir, checkpoint, tables, partition_by={"packets": ["date"]},
                      available_now=available_now, prepare=capture_packets_with_sensor)


def _run_and_read(spark: SparkSession, name: str, job, base_dir: str, table: str, columns: list[str]):
    out, ckpt = _dirs(spark, name)
    await_all(job(spark, base_dir, out, ckpt))
    return spark.read.parquet(f"{out}/{table}").select(*columns)


def ingest_web_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proxy records streamed into typed access events (resumable)."""
    return _run_and_read(spark, "ingest-web", ingest_web_job, base_dir, "events", ACCESS_EVENT_COLUMNS)


def ingest_db_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database records streamed into executed statements (resumable)."""
    return _run_and_read(spark, "ingest-db", ingest_db_job, base_dir, "statements", STATEMENT_COLUMNS)


def ingest_icmp_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture files streamed into typed packets (resumable)."""
    return _run_and_read(spark, "ingest-icmp", ingest_icmp_job, base_dir, "packets", PACKET_COLUMNS)


def tag_sources_jobs(spark: SparkSession, source_dir: str, exchange_dir: str, checkpoint: str,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Three streams, one per source, appending tagged lines to the exchange
    folder, each with its own checkpoint."""
    web_lines = tagged_web(access_events(stream_table(spark, source_dir, "web_access")))
    db_lines = tagged_db(db_statements(stream_table(spark, source_dir, "db_log")))
    icmp_lines = tagged_icmp(icmp.parse_icmp_capture(
        stream_table(spark, source_dir, "icmp_capture").select("line_id", "line")))
    return [run_append(df, f"{exchange_dir}/{name}", f"{checkpoint}/{name}", available_now=available_now)
            for name, df in (("nginx_log", web_lines), ("mysql_log", db_lines), ("firewall_log", icmp_lines))]


def tag_log_sources_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "tag-sources")
    await_all(*tag_sources_jobs(spark, base_dir, out, ckpt))
    return spark.read.parquet(f"{out}/*").select("event_type", "source_id", "ts", "message")


# ---- scans per client --------------------------------------------------------------

def stream_login_streak_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    events = web.parse_access_strict(stream_table(spark, source_dir, "web_access", max_files))
    scan = streaks({"ip": "string"}, "record_id", web.is_failed_login(F.col("url"), F.col("status")))
    return run_scan(events, scan, lambda rows: rows.select("record_id", "ip", "count"), out_dir, checkpoint,
                    available_now=available_now)


def stream_login_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live failed-login streak per client (final result of the stream)."""
    out, ckpt = _dirs(spark, "login-streak")
    await_all(stream_login_streak_job(spark, base_dir, out, ckpt))
    return spark.read.parquet(out).select("record_id", "ip", "count")


def stream_late_events_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           delay_seconds: int = 60, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Every access event with the watermark at its arrival; late ones are tagged, not dropped."""
    events = web.parse_access_strict(stream_table(spark, source_dir, "web_access", max_files))
    late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("late")
    return run_scan(events, arrival_watermark("ts", "record_id", delay_seconds),
                    lambda rows: rows.select("record_id", "ts", "watermark", late), out_dir, checkpoint, available_now=available_now)


def stream_late_event_policy(spark: SparkSession, base_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Live tagging of late access events (final result of the stream)."""
    out, ckpt = _dirs(spark, "late-events")
    await_all(stream_late_events_job(spark, base_dir, out, ckpt, delay_seconds))
    return spark.read.parquet(out).select("record_id", "ts", "watermark", "late")


def stream_prior_hits_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    rows = scoring_fields(stream_table(spark, source_dir, "tagged_events", max_files))
    scan = streaks({"ip": "string", "url": "string"}, "event_id", F.lit(True))
    return run_scan(rows, scan, lambda r: r.select("event_id", "ip", "url", (F.col("count") - 1).alias("prior"), "count"),
                    out_dir, checkpoint, available_now=available_now)


def stream_prior_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live per-(client, URL) counters (final result of the stream)."""
    out, ckpt = _dirs(spark, "prior-hits")
    await_all(stream_prior_hits_job(spark, base_dir, out, ckpt))
    return spark.read.parquet(out).select("event_id", "ip", "url", "prior", "count")


def timed_packets(lines: DataFrame) -> DataFrame:
    """The packets of capture lines that a trailing count can place in time."""
    return (icmp.parse_icmp_capture(lines.select("line_id", "line")).filter(F.col("parse_ok") & F.col("ts").isNotNull())
            .select("line_id", "ts", "src_ip", "type"))


PACKET_SCAN = ("src_ip", "ts", "line_id", "type")


def stream_trailing_requests_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                                 max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    packets = timed_packets(stream_table(spark, source_dir, "icmp_capture", max_files))
    return run_scan(packets, trailing(*PACKET_SCAN), lambda rows: rows.select("line_id", "ts", "src_ip", "type", "count"),
                    out_dir, checkpoint, available_now=available_now)


def stream_trailing_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live sliding 60-second request counts (final result of the stream)."""
    out, ckpt = _dirs(spark, "trailing")
    await_all(stream_trailing_requests_job(spark, base_dir, out, ckpt))
    return spark.read.parquet(out).select("line_id", "ts", "src_ip", "type", "count")


def stream_flood_alerts_jobs(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                             max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Flood alerts appended by date, plus a quarantine of unparsed echo lines."""
    lines = stream_table(spark, source_dir, "icmp_capture", max_files)
    attack_map = read_table(spark, source_dir, "attack_map")

    def alerts(counted: DataFrame) -> DataFrame:
        predicted = counted.withColumn("prediction", icmp.flood_prediction(F.col("count")))
        return technique_id(predicted, attack_map).withColumn("date", utc_date(F.col("ts")))

    quarantine = icmp.parse_icmp_capture(lines.select("line_id", "line")).filter(~F.col("parse_ok")).select("line_id", F.lit("echo_grammar").alias("reason"))
    return [run_scan(timed_packets(lines).filter(F.col("src_ip").isNotNull()), trailing(*PACKET_SCAN), alerts,
                     f"{out_dir}/alerts", f"{checkpoint}/alerts", ["date"], available_now),
            run_append(quarantine, f"{out_dir}/quarantine", f"{checkpoint}/quarantine", None, available_now)]


def stream_flood_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live ICMP path: flood alerts with techniques (final result)."""
    out, ckpt = _dirs(spark, "flood-alerts")
    await_all(*stream_flood_alerts_jobs(spark, base_dir, out, ckpt))
    return spark.read.parquet(f"{out}/alerts").select(
        "line_id", "ts", "src_ip", "type", "count", "prediction", "technique_id")


# ---- live scoring with saved models --------------------------------------------

def stream_score_web_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         model_path: str, available_now: bool = True) -> StreamingQuery:
    rows = scoring_fields(stream_table(spark, source_dir, "tagged_events"))
    scan = streaks({"ip": "string"}, "event_id", web.is_failed_login(F.col("url"), F.col("status").try_cast("int")))
    model = load_model(model_path)

    def scored(counted: DataFrame) -> DataFrame:
        return model.transform(counted).select(
            "event_id", F.col("logs").alias("log"), "count",
            web.web_label_name(F.col("prediction").cast("int")).alias("predicted_label"))

    return run_scan(rows.select("event_id", "ip", "url", "status", "logs"), scan, scored, out_dir, checkpoint,
                    available_now=available_now)


def stream_score_web(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live web scoring: the client's streak, then the saved ensemble."""
    path = web_models.ensemble_model_path(spark, base_dir)
    out, ckpt = _dirs(spark, "score-web")
    await_all(stream_score_web_job(spark, base_dir, out, ckpt, path))
    return spark.read.parquet(out).select("event_id", "log", "count", "predicted_label")


def stream_score_db_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        sqli_path: str, xss_path: str, available_now: bool = True) -> StreamingQuery:
    stmts = db_statements(stream_table(spark, source_dir, "db_log"))
    scored = payload_models.score_statements(stmts, sqli_path, xss_path)
    return run_append(scored, out_dir, checkpoint, available_now=available_now)


def stream_score_db(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live database scoring with the saved injection and scripting models."""
    from logwarden.models import registry
    sqli = registry.saved_model_path("sqli", base_dir, lambda: payload_models.train_sqli(spark, base_dir)[1])
    xss = registry.saved_model_path("xss", base_dir, lambda: payload_models.train_xss(spark, base_dir)[1])
    out, ckpt = _dirs(spark, "score-db")
    await_all(stream_score_db_job(spark, base_dir, out, ckpt, sqli, xss))
    return spark.read.parquet(out).select("record_id", "statement", "route", "predicted_label")


def stream_score_icmp_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          model_path: str, available_now: bool = True) -> StreamingQuery:
    packets = timed_packets(stream_table(spark, source_dir, "icmp_capture")).filter(F.col("src_ip").isNotNull())
    attack_map, model = read_table(spark, source_dir, "attack_map"), load_model(model_path)

    def alerts(counted: DataFrame) -> DataFrame:
        scored = predict_flood(model, counted).withColumn(
            "prediction", F.when(F.col("predicted") == 1, F.lit("Denial of Service")).otherwise(F.lit("normal")))
        return enrich_attack(scored, attack_map).drop("predicted").withColumn("date", utc_date(F.col("ts")))

    return run_scan(packets, trailing(*PACKET_SCAN), alerts, out_dir, checkpoint, ["date"], available_now)


def stream_score_icmp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live ICMP scoring with the saved flood model, alerts with techniques."""
    from logwarden.models import registry
    path = registry.saved_model_path("flood", base_dir, lambda: flood_model.train_and_save(spark, base_dir)[1])
    out, ckpt = _dirs(spark, "score-icmp")
    await_all(stream_score_icmp_job(spark, base_dir, out, ckpt, path))
    return spark.read.parquet(out).drop("date", "batch")


# ---- rule detection on tagged lines --------------------------------------------

def detect_rule_alerts_jobs(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Rule detection as streams: web lines carry a streak per client from
    batch to batch, firewall lines the last minute of requests per source,
    database lines nothing. Each type is its own query writing to
    ``alerts/event_type=<type>`` by date; rejected lines go to ``rejected``
    with their reason."""
    decoded = decode_tagged(stream_table(spark, source_dir, "tagged_events", max_files))
    attack_map = read_table(spark, source_dir, "attack_map")
    base = ["event_id", "received_at", "log_entry"]

    def lines(kind: str) -> DataFrame:
        return decoded.filter(F.col("reason").isNull() & (F.col("event_type") == kind))

    def enriched(rows: DataFrame, count: Column, prediction: Column) -> DataFrame:
        alerts = rows.select(*base, count.cast("long").alias("count"), prediction.cast("string").alias("prediction"))
        return enrich_attack(alerts, attack_map).withColumn("date", utc_date(F.col("received_at")))

    count, nothing = F.col("count"), F.lit(None)
    label = web.web_label_name(web.label_v2(count, F.col("status"), F.col("referrer"), F.col("url")))
    web_rows = lines("nginx_log").select(*base, "ip", "url", "status", "referrer")
    fw_rows = lines("firewall_log").select(*base, F.col("fw.src_ip").alias("src_ip"), F.col("fw.type").alias("ptype"))
    rejected = decoded.filter(F.col("reason").isNotNull()).select("event_id", "message", "reason")
    alerts = f"{out_dir}/alerts"
    return [
        run_scan(web_rows, streaks({"ip": "string"}, "event_id", web.is_failed_login(F.col("url"), F.col("status"))),
                 lambda rows: enriched(rows, count, label), f"{alerts}/event_type=nginx_log", f"{checkpoint}/nginx_log",
                 ["date"], available_now),
        run_scan(fw_rows, trailing("src_ip", "received_at", "event_id", "ptype"),
                 lambda rows: enriched(rows, count, icmp.flood_prediction(count)), f"{alerts}/event_type=firewall_log",
                 f"{checkpoint}/firewall_log", ["date"], available_now),
        run_tables(lines("mysql_log"), alerts, f"{checkpoint}/mysql_log",
                   {"event_type=mysql_log": lambda rows: enriched(rows, nothing, nothing)},
                   {"event_type=mysql_log": ["date"]}, available_now),
        run_append(rejected, f"{out_dir}/rejected", f"{checkpoint}/rejected", None, available_now),
    ]


def detect_rule_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream form of rule detection (final alerts, same rows as batch)."""
    out, ckpt = _dirs(spark, "rule-alerts")
    await_all(*detect_rule_alerts_jobs(spark, base_dir, out, ckpt))
    return spark.read.parquet(f"{out}/alerts").select(*ALERT_COLUMNS)


def reset_prior_hits_job(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Live per-(client, URL) counters with operator resets: rows carry the
    number of resets at or before their arrival (their epoch) and count per
    (client, URL) within it. Counters of finished epochs are not carried on."""
    from logwarden.plans.tagged import with_reset_epoch
    rows = scoring_fields(stream_table(spark, source_dir, "tagged_events", max_files))
    rows = with_reset_epoch(rows, read_table(spark, source_dir, "counter_resets"))
    scan = streaks({"ip": "string", "url": "string", "epoch": "int"}, "event_id", F.lit(True), newest_only="epoch")
    return run_scan(rows, scan, lambda r: r.select(
        "event_id", "ip", "url", "epoch", (F.col("count") - 1).alias("prior"), "count"), out_dir, checkpoint,
        available_now=available_now)


def stream_reset_prior_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "reset-prior-hits")
    await_all(reset_prior_hits_job(spark, base_dir, out, ckpt))
    return spark.read.parquet(out).select("event_id", "ip", "url", "epoch", "prior", "count")

"""The served flow: tagged lines routed to the trained web, database and
ICMP models, enriched with attack techniques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.models import registry
from logwarden.models.common import load_model
from logwarden.models.flood import predict_flood
from logwarden.operators import web
from logwarden.operators.enrich import enrich_attack
from logwarden.operators.scan import keyed_streak
from logwarden.operators.tagged import decode_tagged
from logwarden.operators.trailing import trailing_count
from logwarden.plans import flood_model, payload_models, web_models
from logwarden.plans.tagged import ALERT_COLUMNS, arrival_bucket
from logwarden.sources.tables import read_table


def model_alerts(tagged: DataFrame, attack_map: DataFrame, web_path: str, sqli_path: str, xss_path: str,
                 flood_path: str) -> DataFrame:
    decoded = decode_tagged(tagged).filter(F.col("reason").isNull())
    cols = ["event_id", "received_at", "event_type", "log_entry"]

    web_rows = decoded.filter(F.col("event_type") == "nginx_log").withColumn(
        "logs", F.concat_ws(" ", "ip", "method", "url", "status_text", "size_text", "referrer"))
    web_rows = keyed_streak(web_rows, ["ip"], [F.col("event_id")], arrival_bucket(),
                            web.is_failed_login(F.col("url"), F.col("status")))
    web_part = load_model(web_path).transform(web_rows).select(
        *cols, "count", web.web_label_name(F.col("prediction").cast("int")).alias("prediction"))

    fw_rows = decoded.filter(F.col("event_type") == "firewall_log") \
        .withColumn("src_ip", F.col("fw.src_ip")).withColumn("ptype", F.col("fw.type"))
    fw_rows = trailing_count(fw_rows, "src_ip", "received_at", ["event_id"], F.col("ptype") == "request", 60)
    fw_part = predict_flood(load_model(flood_path), fw_rows.select(*cols, "count")).select(
        *cols, "count", F.when(F.col("predicted") == 1, F.lit("Denial of Service"))
        .otherwise(F.lit("normal")).alias("prediction"))

    db_rows = decoded.filter(F.col("event_type") == "mysql_log").select(
        *cols, F.col("event_id").alias("record_id"), F.col("log_entry").alias("sql_query"))
    scored_db = payload_models.score_statements(db_rows.select("record_id", "sql_query"), sqli_path, xss_path)
    db_part = db_rows.join(scored_db.select("record_id", "predicted_label"), "record_id", "left").select(
        *cols, F.lit(None).cast("long").alias("count"),
        F.coalesce(F.col("predicted_label"), F.lit("Normal")).alias("prediction"))

    scored = web_part.unionByName(fw_part).unionByName(db_part)
    return enrich_attack(scored, attack_map).select(*ALERT_COLUMNS)


def detect_model_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged lines scored by the saved web, database and flood models."""
    web_path = web_models.ensemble_model_path(spark, base_dir)
    sqli = registry.saved_model_path("sqli", base_dir, lambda: payload_models.train_sqli(spark, base_dir)[1])
    xss = registry.saved_model_path("xss", base_dir, lambda: payload_models.train_xss(spark, base_dir)[1])
    flood = registry.saved_model_path("flood", base_dir, lambda: flood_model.train_and_save(spark, base_dir)[1])
    return model_alerts(read_table(spark, base_dir, "tagged_events"), read_table(spark, base_dir, "attack_map"),
                        web_path, sqli, xss, flood)

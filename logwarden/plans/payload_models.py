"""Payload-model jobs: training the scripting and injection models and
scoring database statements with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.models import registry
from logwarden.models.common import load_model, save_model
from logwarden.models.payload import fit_sqli_model, fit_xss_model, predict_sqli, predict_xss
from logwarden.operators import db, metrics, sampling
from logwarden.plans.db import db_statements
from logwarden.plans.payloads import clean_payload_samples
from logwarden.session import new_run_dir
from logwarden.sources.tables import read_table

TEST_SHARE = 0.3
SEED = 42


def _split(spark: SparkSession, base_dir: str, labels: tuple[int, int]) -> DataFrame:
    rows = clean_payload_samples(spark, base_dir).filter(F.col("label").isin(*labels))
    return sampling.holdout(rows, ["query", "label"], TEST_SHARE, SEED)


def train_xss(spark: SparkSession, base_dir: str, threshold: float = 0.5):
    """Fit and save the scripting model; return (test accuracy row, path)."""
    rows = _split(spark, base_dir, (0, 2))
    model = fit_xss_model(rows.filter(F.col("split") == "train"))
    path = save_model(model, new_run_dir(spark, "xss-model"))
    test = predict_xss(load_model(path), rows.filter(F.col("split") == "test"), threshold)
    acc = metrics.accuracy(test, "label", "predicted").select(F.col("n").alias("n_test"), "accuracy")
    return acc, path


def train_sqli(spark: SparkSession, base_dir: str):
    """Fit and save the injection model; return (test accuracy row, path)."""
    rows = _split(spark, base_dir, (0, 1))
    model = fit_sqli_model(rows.filter(F.col("split") == "train"))
    path = save_model(model, new_run_dir(spark, "sqli-model"))
    test = predict_sqli(load_model(path), rows.filter(F.col("split") == "test"))
    acc = metrics.accuracy(test, "label", "predicted").select(F.col("n").alias("n_test"), "accuracy")
    return acc, path


def train_xss_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scripting model: test size and accuracy on the 30% holdout."""
    return train_xss(spark, base_dir)[0]


def probe_xss(spark: SparkSession, base_dir: str, model_path: str, threshold: float = 0.7) -> DataFrame:
    """The saved scripting model's verdict on each labelled payload that it
    wasn't trained on."""
    probes = _split(spark, base_dir, (0, 2)).filter(F.col("split") == "test").select("query", "label")
    return predict_xss(load_model(model_path), probes, threshold, "prediction", "probability") \
        .select("query", "label", "probability", "prediction")


def probe_accuracy(verdicts: DataFrame) -> DataFrame:
    """Number of probes and the percentage judged right, for reports."""
    return metrics.accuracy(verdicts, "label", "prediction").select("n", (100 * F.col("accuracy")).alias("percent_right"))


def validate_xss_model(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Held-out payloads judged by the saved scripting model at a stricter
    threshold than the served one; ``probe_accuracy`` sums them up."""
    path = registry.saved_model_path("xss", base_dir, lambda: train_xss(spark, base_dir)[1])
    return probe_xss(spark, base_dir, path, threshold)


def train_sqli_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injection model: test size and accuracy on the 30% holdout."""
    return train_sqli(spark, base_dir)[0]


def score_statements(statements: DataFrame, sqli_path: str, xss_path: str) -> DataFrame:
    """Allow-list, route, then score each routed statement with its model
    only; Allowlist and Unknown routes are Normal."""
    screened = db.screen_statements(statements)
    base = ["record_id", "statement", "route"]
    sqli_rows = screened.filter(F.col("route") == "SQLi").select(*base)
    xss_rows = screened.filter(F.col("route") == "XSS").select(*base)
    rest = screened.filter(~F.col("route").isin("SQLi", "XSS")).select(
        *base, F.lit("Normal").alias("predicted_label"))
    sqli = predict_sqli(load_model(sqli_path), sqli_rows.withColumnRenamed("statement", "query")) \
        .withColumnRenamed("query", "statement") \
        .select(*base, F.when(F.col("predicted") == 1, F.lit("SQL Injection"))
                .otherwise(F.lit("Normal")).alias("predicted_label"))
    xss = predict_xss(load_model(xss_path), xss_rows.withColumnRenamed("statement", "query")) \
        .withColumnRenamed("query", "statement") \
        .select(*base, F.when(F.col("predicted") == 2, F.lit("Cross-Site Scripting"))
                .otherwise(F.lit("Normal")).alias("predicted_label"))
    return rest.unionByName(sqli).unionByName(xss)


def score_sql_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database statements scored by the saved injection and scripting models."""
    _, sqli_path = train_sqli(spark, base_dir)
    _, xss_path = train_xss(spark, base_dir)
    stmts = db_statements(read_table(spark, base_dir, "db_log"))
    return score_statements(stmts, sqli_path, xss_path)

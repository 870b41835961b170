"""Labelled payload set: cleaning, class statistics, split and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.tokenize import injection_tokens as injection_scan, markup_tokens as markup_scan
from logwarden.operators import sampling
from logwarden.plans.db import db_statements
from logwarden.operators.db import screen_statements
from logwarden.sources.tables import read_table


def clean_payloads(samples: DataFrame) -> DataFrame:
    """Rows with neither field null, whole-row repeats removed."""
    return samples.select("query", "label").dropna().dropDuplicates(["query", "label"])


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced class weights: N / (C x n_class)."""
    counts = class_counts(df, label)
    total = counts.select(F.sum("n")).scalar()
    classes = counts.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("weight", total.cast("double") / (classes * F.col("n")))


def clean_payload_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled payloads without nulls or whole-row repeats."""
    return clean_payloads(read_table(spark, base_dir, "payload_samples"))


def payload_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class of the cleaned payload set."""
    return class_counts(clean_payload_samples(spark, base_dir)).select("label", "n")


def payload_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the cleaned payload set."""
    return class_weights(clean_payload_samples(spark, base_dir)).select("label", "n", "weight")


def holdout_split(spark: SparkSession, base_dir: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 70/30 train/test split of the cleaned payload set."""
    return sampling.holdout(clean_payload_samples(spark, base_dir), ["query", "label"],
                            test_share, seed).select("query", "label", "split")


def markup_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scripting-model tokens of each distinct cleaned payload."""
    queries = clean_payload_samples(spark, base_dir).select("query").distinct()
    return queries.select("query", markup_scan(F.col("query")).alias("tokens"))


def injection_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injection-model tokens of each screened database statement."""
    stmts = screen_statements(db_statements(read_table(spark, base_dir, "db_log")))
    return stmts.select("record_id", injection_scan(F.col("statement")).alias("tokens"))

"""Model jobs on the sf0.01 tables meet their quality bars."""

from pyspark.sql import functions as F

from logwarden.plans import payload_models


def majority_share(spark, sf001, labels):
    from logwarden.operators import sampling
    from logwarden.plans.payloads import clean_payload_samples
    rows = sampling.holdout(clean_payload_samples(spark, sf001).filter(F.col("label").isin(*labels)),
                            ["query", "label"], 0.3, 42).filter(F.col("split") == "test")
    counts = [r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def test_payload_models_beat_the_majority_class(spark, sf001):
    xss_acc, _ = payload_models.train_xss(spark, sf001)
    sqli_acc, _ = payload_models.train_sqli(spark, sf001)
    assert xss_acc.first()["accuracy"] >= majority_share(spark, sf001, (0, 2))
    assert sqli_acc.first()["accuracy"] >= majority_share(spark, sf001, (0, 1))


def test_script_statements_are_scored_as_scripting(spark, data_root):
    sf01 = f"{data_root}/sf0.1"  # smaller sets have too few script payloads to learn from
    _, xss_path = payload_models.train_xss(spark, sf01)
    _, sqli_path = payload_models.train_sqli(spark, sf01)
    from logwarden.plans.db import db_statements
    from logwarden.sources.tables import read_table
    scored = payload_models.score_statements(db_statements(read_table(spark, sf01, "db_log")), sqli_path, xss_path)
    scripts = scored.filter(F.col("statement").contains("<script"))
    share = scripts.agg(F.avg((F.col("predicted_label") == "Cross-Site Scripting").cast("double"))).first()[0]
    assert scripts.count() > 0 and share >= 0.9

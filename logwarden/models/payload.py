"""Payload models: scripting (XSS) logistic regression and SQL-injection
boosted trees, each saved together with its featurizer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.models.common import l2_reg_param, positive_probability
from logwarden.operators.text_features import fit_featurized_pipeline, fit_tfidf, token_term_stages

XSS_LABEL = 2
SQLI_LABEL = 1
# Every step of the logistic regression adds up one coefficient a term from each partition, so partitions have so many rows.
ROWS_PER_PARTITION = 250_000
# Tree training holds a 4-byte bin for every row and term; this much of them to a partition.
BINNED_BYTES = 128 << 20


def gathered(rows: DataFrame, n: int, most: int = ROWS_PER_PARTITION) -> DataFrame:
    """The ``n`` training rows in no more partitions than they need."""
    return rows.coalesce(max(1, -(-n // most)))


def fit_xss_model(train: DataFrame, c: float = 1.0, text: str = "query") -> PipelineModel:
    """L2 logistic regression (C = ``c``) on TF-IDF of 1- to 3-grams of the
    markup tokens; the vocabulary is every training term."""
    rows = train.withColumn("y", (F.col("label") == XSS_LABEL).cast("double"))
    featurizer = fit_tfidf(rows, token_term_stages(text, "markup", 3), k=None)
    n = rows.count()
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100,
                            regParam=l2_reg_param(c, max(n, 1)), elasticNetParam=0.0,
                            standardization=False)
    return fit_featurized_pipeline(gathered(rows, n), featurizer, lr)


def predict_xss(model: PipelineModel, rows: DataFrame, threshold: float = 0.5,
                out: str = "predicted", probability: str | None = None) -> DataFrame:
    """2 when the probability of the scripting class reaches ``threshold``,
    else 0. ``probability`` names a column to keep that probability in."""
    scored = model.transform(rows)
    pred = F.when(positive_probability() >= threshold, F.lit(XSS_LABEL)).otherwise(F.lit(0))
    kept = [positive_probability().alias(probability)] if probability else []
    return scored.select(*[F.col(c) for c in rows.columns], *kept, pred.alias(out))


def spread_for_trees(rows: DataFrame, terms: int, most: int = BINNED_BYTES) -> DataFrame:
    """Training rows in enough partitions for their binned features, which
    take far more room than the text that the rows are made from."""
    parts = -(-rows.count() * terms * 4 // most)
    return rows if parts <= 1 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


def fit_sqli_model(train: DataFrame, text: str = "query", seed: int = 42) -> PipelineModel:
    """Binary gradient-boosted trees on TF-IDF of the injection tokens."""
    rows = train.withColumn("y", (F.col("label") == SQLI_LABEL).cast("double"))
    featurizer = fit_tfidf(rows, token_term_stages(text, "injection", 1), k=None)
    terms = next(len(s.vocabulary) for s in featurizer.stages if isinstance(s, CountVectorizerModel))
    gbt = GBTClassifier(featuresCol="features", labelCol="y", seed=seed)
    return fit_featurized_pipeline(spread_for_trees(rows, terms), featurizer, gbt)


def predict_sqli(model: PipelineModel, rows: DataFrame, out: str = "predicted") -> DataFrame:
    """1 for injection, else 0."""
    scored = model.transform(rows)
    pred = F.when(F.col("prediction") == 1.0, F.lit(SQLI_LABEL)).otherwise(F.lit(0))
    return scored.select(*[F.col(c) for c in rows.columns], pred.alias(out))

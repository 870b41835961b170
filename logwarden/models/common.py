"""Shared pieces of the training recipes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_balanced_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Add balanced class weights N / (C x n_class). The per-class table has
    one row per class and is broadcast."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))
    total = counts.select(F.sum("_class_rows")).scalar()
    classes = counts.select(F.count(F.lit(1))).scalar()
    weights = counts.select(
        label, (total.cast("double") / (classes * F.col("_class_rows"))).alias(out))
    return df.join(F.broadcast(weights), label, "left")


def positive_probability(probability: str = "probability", index: int = 1) -> Column:
    return F.get(vector_to_array(F.col(probability)), index)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def l2_reg_param(c: float, total_weight: float) -> float:
    """Spark's regParam matching an L2 penalty of strength 1/C on a summed
    (not averaged) loss: the loss is divided by the total weight."""
    return 1.0 / (c * total_weight)

"""Attack-technique enrichment of detector predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task; a larger one is joined
# with a shuffle instead.
BROADCAST_MAX_ROWS = 100_000

# Predictions meaning "no attack": they get no technique at all.
NORMAL_PREDICTIONS = ("Normal", "normal")

TECHNIQUE_COLUMNS = ["mitre_id", "mitre_technique_name", "mitre_tactics",
                     "mitre_mitigations_id", "mitre_url"]


def small_side(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after checking its size; larger ones are
    left to a shuffle join."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def enrich_attack(df: DataFrame, attack_map: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Add the five technique columns by exact match on the prediction.

    Normal predictions get nulls; anything else without a match, a null
    prediction included, gets ``Unknown`` (id, name, tactics) and ``N/A``
    (mitigations, url).
    """
    dim = attack_map.select(
        F.col("prediction").alias("_p"),
        F.lit(True).alias("_matched"),
        F.col("technique_id").alias("_id"),
        F.col("technique_name").alias("_name"),
        F.col("tactics").alias("_tactics"),
        F.col("mitigations").alias("_mit"),
        F.col("reference_url").alias("_url"),
    )
    joined = df.join(small_side(dim), df[prediction] == F.col("_p"), "left")
    matched = F.col("_matched").isNotNull()
    normal = F.col(prediction).isin(*NORMAL_PREDICTIONS)

    def pick(src: str, unknown: str):
        return (F.when(matched, F.col(src))
                .when(normal, F.lit(None).cast("string"))
                .otherwise(F.lit(unknown)))

    return (joined
            .withColumn("mitre_id", pick("_id", "Unknown"))
            .withColumn("mitre_technique_name", pick("_name", "Unknown"))
            .withColumn("mitre_tactics", pick("_tactics", "Unknown"))
            .withColumn("mitre_mitigations_id", pick("_mit", "N/A"))
            .withColumn("mitre_url", pick("_url", "N/A"))
            .drop("_p", "_matched", "_id", "_name", "_tactics", "_mit", "_url"))


def technique_id(df: DataFrame, attack_map: DataFrame, prediction: str = "prediction",
                 out: str = "technique_id") -> DataFrame:
    """Just the technique id of the prediction; null when there is none."""
    dim = attack_map.select(F.col("prediction").alias("_p"), F.col("technique_id").alias(out))
    return df.join(small_side(dim), df[prediction] == F.col("_p"), "left").drop("_p")

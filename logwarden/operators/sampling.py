"""Seeded splits and cross-validation folds, computed per row from hashes so
the result does not depend on partitioning and never needs a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.patterns import DOTTED_QUAD
from logwarden.operators.scan import keyed_running_count

_UNIT = float(1 << 32)


def unit_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) from the MD5 of the seed and the columns; reproducible
    in any engine that has MD5."""
    text = F.concat_ws("\u0001", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_UNIT)


def holdout(df: DataFrame, key_cols: Sequence[str], test_share: float = 0.3, seed: int = 42,
            out: str = "split") -> DataFrame:
    """Unstratified train/test split: a row is ``test`` when its hash falls
    below ``test_share``. A row's split depends only on its key and the seed."""
    u = unit_hash(seed, *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols])
    return df.withColumn(out, F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def at_most(df: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """All rows when there are no more than ``rows``, else a sample of about
    that many, chosen by a hash of the whole row."""
    n = df.count()
    if n <= rows:
        return df
    slot = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 30))
    return df.where(slot < F.lit(rows * (1 << 30) // n))


def _rank_within(df: DataFrame, keys: Sequence[str], seed: int, tiebreak: Sequence[str]) -> DataFrame:
    # Rank rows in hash order within each key. The scan is bucketed by the
    # hash's top 20 bits, so a large class is ranked by up to a million tasks
    # of bounded size.
    h = F.conv(F.substring(F.md5(F.concat_ws("\u0001", F.lit(str(seed)),
                                             *[F.col(c).cast("string") for c in tiebreak])), 1, 8),
               16, 10).cast("long")
    ranked = df.withColumn("_h", h)
    return keyed_running_count(ranked, list(keys), [F.col("_h")] + [F.col(c) for c in tiebreak],
                               F.shiftright(F.col("_h"), 12), out="_rank").drop("_h")


def stratified_folds(df: DataFrame, label: str, k: int = 4, seed: int = 0,
                     tiebreak: Sequence[str] = ("record_id",), out: str = "fold") -> DataFrame:
    """k folds keeping each class's share: within a label, rows are ranked in
    seeded hash order and dealt round-robin, so fold sizes differ by at most 1."""
    ranked = _rank_within(df, [label], seed, tiebreak)
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def first_dotted_quad(text: Column) -> Column:
    return F.regexp_extract(text, DOTTED_QUAD, 1)


def group_folds(df: DataFrame, group: str, k: int = 4, seed: int = 0, out: str = "fold") -> DataFrame:
    """k folds with every group in exactly one fold. Distinct groups are
    ranked in seeded hash order and dealt round-robin, so with at least k
    groups no fold is empty. Sizes follow the groups and are not balanced."""
    groups = df.select(group).distinct().withColumn("_one", F.lit(1))
    ranked = _rank_within(groups, ["_one"], seed, [group])
    folds = ranked.select(group, ((F.col("_rank") - 1) % k).cast("int").alias(out))
    return df.join(folds, group, "left")

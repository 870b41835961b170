"""Trailing-window request counts per source (the flood feature).

For each packet: how many counted packets (echo requests) of the same source
lie in [ts - window, ts] and come at or before it in (ts, tie-break) order.

Rows are partitioned by (source, window-wide time bucket). Counted rows are
also copied into the next bucket, so each bucket holds every row its window
can reach. Inside a bucket the count is the difference of two running
counts: counted rows so far, minus counted rows older than ts - window. Both
frames are linear after the sort, and a flooding source is spread over its
buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.timefmt import MICROS_PER_SECOND


def trailing_count(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], counted: Column,
                   seconds: int = 60, out: str = "count") -> DataFrame:
    width = seconds * MICROS_PER_SECOND
    base = (df.withColumn("_us", F.unix_micros(F.col(ts)))
            .withColumn("_b", F.floor(F.col("_us") / F.lit(width)).cast("long"))
            .withColumn("_c", F.when(counted, F.lit(1)).otherwise(F.lit(0))))
    # A counted row also goes to the next bucket, as context for its rows.
    home = F.col("_b")
    both = (base.withColumn("_to", F.explode(F.when(F.col("_c") == 1, F.array(home, home + 1)).otherwise(F.array(home))))
            .withColumn("_own", F.col("_to") == home).drop("_b").withColumnRenamed("_to", "_b"))
    order = [F.col("_us")] + [F.col(c) for c in tiebreak]
    upto = (Window.partitionBy(key, "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    older = (Window.partitionBy(key, "_b").orderBy(F.col("_us"))
             .rangeBetween(Window.unboundedPreceding, -(width + 1)))
    counted_rows = (both
                    .withColumn("_upto", F.sum("_c").over(upto))
                    .withColumn("_older", F.coalesce(F.sum("_c").over(older), F.lit(0))))
    return (counted_rows.filter(F.col("_own"))
            .withColumn(out, (F.col("_upto") - F.col("_older")).cast("long"))
            .drop("_us", "_b", "_c", "_own", "_upto", "_older"))


def window_snapshot(requests: DataFrame, key: str, ts: str, seconds: int = 60,
                    out: str = "count") -> DataFrame:
    """Batch view of a live counter: each row gets its source's number of rows
    in [T - window, T], T being the newest timestamp of the whole batch.

    T is a scalar subquery (one partial max per task); the per-source counts
    are joined back on the source, which adaptive execution broadcasts when
    measured small and splits when one source is skewed.
    """
    newest = requests.select(F.max(ts)).scalar()
    recent = (requests.filter(F.col(ts) >= newest - F.expr(f"INTERVAL {int(seconds)} SECONDS"))
              .filter(F.col(ts) <= newest)
              .groupBy(key).agg(F.count(F.lit(1)).alias("_recent")))
    return (requests.join(recent, key, "left")
            .withColumn(out, F.coalesce(F.col("_recent"), F.lit(0)).cast("long"))
            .drop("_recent"))

"""Skew-safe ordered scans per key.

A running count or streak per client is naturally a window partitioned by the
client. One hot client (a flood source, a password-guessing bot) would then
put all of its rows into a single task. These scans instead partition by
(key, time bucket): each bucket is scanned locally, a small per-bucket
summary is scanned per key to get the value carried into each bucket, and the
carry is added back with an equi-join on (key, bucket). Bucket size bounds
task size by time span and traffic rate, not by the key's total volume.

The bucket column must be non-decreasing in the scan order within a key, and
key columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_streak(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 bucket: Column, hit: Column, out: str = "count", start: DataFrame | None = None) -> DataFrame:
    """Per key, in ``order``: the number of consecutive rows up to and
    including each row for which ``hit`` is true; a row where it is false
    resets the streak to 0. With ``hit`` always true this is a running count.
    A key's streak begins with 0, or with its value in ``start`` (keys, start).
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    rows = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (df.withColumn("_bkt", bucket)
             .withColumn("_hit", F.coalesce(hit, F.lit(False)))
             .withColumn("_rn", F.count(F.lit(1)).over(rows))
             .withColumn("_last_miss", F.max(F.when(~F.col("_hit"), F.col("_rn"))).over(rows)))

    # One row per (key, bucket): its size and the streak it ends with.
    summary = (local.groupBy(*part)
               .agg(F.max("_rn").alias("_n"), F.max("_last_miss").alias("_lm"))
               .withColumn("_trail", F.col("_n") - F.coalesce(F.col("_lm"), F.lit(0))))
    per_key = (Window.partitionBy(*keys).orderBy("_bkt")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Streak at the end of bucket b: the trailing run of the last bucket r <= b
    # holding a miss, plus the sizes of the all-hit buckets after it.
    cum = F.sum("_n").over(per_key)
    begin = F.lit(0)
    if start is not None:
        summary = summary.join(start.select(*keys, F.col("start").alias("_start")), keys, "left")
        begin = F.coalesce("_start", F.lit(0))
    summary = (summary.withColumn("_cum", cum)
               .withColumn("_anchor", F.when(F.col("_lm").isNotNull(), F.col("_trail") - F.col("_cum")))
               .withColumn("_end", F.coalesce(F.last("_anchor", ignorenulls=True).over(per_key), begin)
                           + F.col("_cum"))
               .withColumn("_carry", F.coalesce(F.lag("_end", 1).over(Window.partitionBy(*keys).orderBy("_bkt")),
                                                begin))
               .select(*part, "_carry"))

    # Equi-join on the scan's own partitioning keys: the large side is already
    # hash-partitioned by them and is not shuffled again.
    joined = local.join(summary, part, "left")
    value = F.when(F.col("_last_miss").isNull(), F.col("_carry") + F.col("_rn")) \
        .otherwise(F.col("_rn") - F.col("_last_miss"))
    drop = ["_bkt", "_hit", "_rn", "_last_miss", "_carry"]
    return joined.withColumn(out, value.cast("long")).drop(*drop)


def keyed_running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                        bucket: Column, out: str = "count") -> DataFrame:
    """Per key, the 1-based position of each row in ``order``."""
    return keyed_streak(df, keys, order, bucket, F.lit(True), out)


def running_max_before(df: DataFrame, order: Sequence[Column | str], bucket: Column, value: str,
                       out: str, keys: Sequence[str] = ()) -> DataFrame:
    """The largest ``value`` among all rows before each row in ``order``
    (null for the first row), over the whole table or within each key.

    Rows are scanned within buckets of ``bucket`` (non-decreasing in
    ``order``); the maxima of earlier buckets come from a per-bucket summary
    of one row per bucket. Over a whole table these can be about as many as
    the rows, so they are scanned in ranges in their turn.
    """
    part = [*keys, "_bkt"]
    within = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = (df.withColumn("_bkt", bucket)
             .withColumn("_local", F.max(value).over(within)))
    summary = local.groupBy(*part).agg(F.max(value).alias("_bmax"))
    if keys:
        before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.withColumn("_carry", F.max("_bmax").over(before)).select(*part, "_carry")
    else:
        summary = _maxima_before(summary)
    return (local.join(summary, part, "left")
            .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
            .drop("_bkt", "_local", "_carry"))


def _maxima_before(buckets: DataFrame) -> DataFrame:
    """_bkt and _carry, the largest _bmax of all buckets before it. A task has
    one range of buckets, and one window the largest value of each range."""
    ranges = buckets.repartitionByRange("_bkt").withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.groupBy("_range").agg(F.max("_bmax").alias("_rmax")).select("_range", F.max("_rmax").over(before).alias("_earlier"))
    inside = Window.partitionBy("_range").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_inside", F.max("_bmax").over(inside)).join(F.broadcast(earlier), "_range")
            .select("_bkt", F.greatest("_inside", "_earlier").alias("_carry")))


def running_falls(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column, value: str,
                  out: str) -> DataFrame:
    """Per key, in ``order``: how often ``value`` has been smaller than in the
    row before, up to and including each row."""
    part = [*keys, "_bkt"]
    rows = Window.partitionBy(*part).orderBy(*order)
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (df.withColumn("_bkt", bucket)
             .withColumn("_fall", F.coalesce(F.col(value) < F.lag(value).over(rows), F.lit(False)).cast("int"))
             .withColumn("_falls", F.sum("_fall").over(so_far))
             .withColumn("_row", F.row_number().over(rows)))
    summary = local.groupBy(*part).agg(F.max("_falls").alias("_inside"), F.min_by(value, "_row").alias("_first"),
                                       F.max_by(value, "_row").alias("_last"))
    # A fall between two buckets counts for all rows of the second one.
    per_key = Window.partitionBy(*keys).orderBy("_bkt")
    between = F.coalesce(F.col("_first") < F.lag("_last").over(per_key), F.lit(False)).cast("int")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_between", between)
               .withColumn("_carry", F.coalesce(F.sum(F.col("_inside") + F.col("_between")).over(before), F.lit(0)) + F.col("_between"))
               .select(*part, "_carry"))
    return (local.join(summary, part, "left").withColumn(out, (F.col("_falls") + F.col("_carry")).cast("int"))
            .drop("_bkt", "_fall", "_falls", "_row", "_carry"))


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                    columns: Sequence[str]) -> DataFrame:
    """Per key, in ``order``: the ``columns`` of the row before and of the row
    after each row, as structs ``before`` and ``after`` (null at the ends)."""
    part = [*keys, "_bkt"]
    rows = Window.partitionBy(*part).orderBy(*order)
    local = (df.withColumn("_bkt", bucket).withColumn("_row", F.struct(*columns))
             .withColumns({"_place": F.row_number().over(rows), "before": F.lag("_row").over(rows),
                           "after": F.lead("_row").over(rows)}))
    ends = local.groupBy(*part).agg(F.min_by("_row", "_place").alias("_first"), F.max_by("_row", "_place").alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_bkt")
    ends = ends.select(*part, F.lag("_last").over(per_key).alias("_earlier"), F.lead("_first").over(per_key).alias("_later"))
    return (local.join(ends, part, "left")
            .withColumns({"before": F.coalesce("before", "_earlier"), "after": F.coalesce("after", "_later")})
            .drop("_bkt", "_row", "_place", "_earlier", "_later"))


def numbered(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Each row's 0-based place in ``order``, which must leave no ties.

    Rows are sorted in ranges, one range a task, and a window adds up only the
    sizes of the ranges. The ranges go to the checkpoint folder first: another
    run of the same sort may cut them at other rows.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
             .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_place", place).join(sizes, "_range")
            .withColumn(out, (F.col("_place") + F.col("_before")).cast("int")).drop("_range", "_place", "_before"))

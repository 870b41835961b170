"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Each id in ``links`` (columns a and b, integers) with ``component``, the
    smallest id it is connected to.

    Rounds of two steps: every id first hooks its larger neighbours, then its
    smaller ones, on to the smallest id beside it. Links only move towards
    smaller ids, so the number of rounds grows with the logarithm of the
    longest chain. Each round is stored in the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hooked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("least"))
        moved = stored(hooked.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct(), "links")
        # Done when every id has one link, and it leads to an id without one.
        roots = moved.select(F.col("b").alias("a")).distinct()
        twice = moved.groupBy("a").count().where("count > 1")
        links = moved
        if twice.isEmpty() and moved.join(roots, "a", "left_semi").isEmpty():
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())

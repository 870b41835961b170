"""Bucketed streak and running-count scans against a direct Python scan."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logwarden.functions.timefmt import utc_floor
from logwarden.operators.scan import keyed_running_count, keyed_streak, running_max_before


def brute_streak(rows):
    out, streak = {}, {}
    for rid, key, ts, hit in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        streak[key] = streak.get(key, 0) + 1 if hit else 0
        out[rid] = streak[key]
    return out


def make_rows(n, keys, seed, hot_share=0.4):
    rng = random.Random(seed)
    base = datetime(2026, 2, 2)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < hot_share else rng.choice(keys)
        ts = base + timedelta(seconds=rng.randrange(0, 6 * 3600))
        rows.append((i, key, ts, rng.random() < 0.8))
    return rows


def test_streak_matches_direct_scan_across_buckets(spark):
    rows = make_rows(3000, ["a", "b", "c"], 1)
    df = spark.createDataFrame(rows, "rid long, key string, ts timestamp, hit boolean")
    got = keyed_streak(df, ["key"], [F.col("ts"), F.col("rid")], utc_floor(F.col("ts"), 600), F.col("hit"))
    result = {r["rid"]: r["count"] for r in got.collect()}
    assert result == brute_streak(rows)


def test_streak_carries_over_empty_and_all_hit_buckets(spark):
    base = datetime(2026, 2, 2)
    # Four hits spread over three buckets, a miss, then two hits.
    rows = [(1, "k", base, True), (2, "k", base + timedelta(hours=1), True),
            (3, "k", base + timedelta(hours=1, minutes=1), True), (4, "k", base + timedelta(hours=5), True),
            (5, "k", base + timedelta(hours=5, minutes=1), False), (6, "k", base + timedelta(hours=6), True),
            (7, "k", base + timedelta(hours=9), True)]
    df = spark.createDataFrame(rows, "rid long, key string, ts timestamp, hit boolean")
    got = keyed_streak(df, ["key"], ["ts", "rid"], utc_floor(F.col("ts"), 3600), F.col("hit"))
    assert [r["count"] for r in got.orderBy("rid").collect()] == [1, 2, 3, 4, 0, 1, 2]


def test_running_count_is_position(spark):
    rows = make_rows(1000, ["x", "y"], 7)
    df = spark.createDataFrame(rows, "rid long, key string, ts timestamp, hit boolean")
    got = keyed_running_count(df, ["key"], ["ts", "rid"], utc_floor(F.col("ts"), 900))
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(r[1], []).append(r[0])
    expected = {rid: i + 1 for rids in by_key.values() for i, rid in enumerate(rids)}
    assert {r["rid"]: r["count"] for r in got.collect()} == expected


def test_running_max_with_a_bucket_for_each_row(spark):
    """The buckets' maxima are shared out to tasks too."""
    rows = spark.range(0, 4000, 1, 8).select("id", ((F.col("id") * 7919) % 4001).alias("v"))
    found = running_max_before(rows, ["id"], F.col("id") * 1000, "v", "most")
    most, expected = None, {}
    for k in range(4000):
        expected[k] = most
        most = max(most or 0, k * 7919 % 4001)
    assert {r.id: r.most for r in found.collect()} == expected
    # No window over all buckets; the one over all ranges has a row for each.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"\], \[_range#\d+ ASC", plan) and not re.findall(r" AS \w+#\d+L?\], \[_bkt#\d+L? ASC", plan)

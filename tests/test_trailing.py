"""Trailing 60-second counts and the batch snapshot."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logwarden.operators.trailing import trailing_count, window_snapshot

BASE = datetime(2026, 2, 2, 0, 0, 0)


def brute(rows, seconds=60):
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    out = {}
    for i, (lid, src, ts, typ) in enumerate(ordered):
        out[lid] = sum(1 for (l2, s2, t2, y2) in ordered[: i + 1]
                       if s2 == src and y2 == "request" and t2 >= ts - timedelta(seconds=seconds))
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, "line_id long, src_ip string, ts timestamp, type string")
    got = trailing_count(df, "src_ip", "ts", ["line_id"], F.col("type") == "request", 60)
    return {r["line_id"]: r["count"] for r in got.collect()}


def test_window_edges(spark):
    rows = [(1, "s", BASE, "request"), (2, "s", BASE + timedelta(seconds=60), "request"),
            (3, "s", BASE + timedelta(seconds=60, microseconds=1), "request")]
    assert run(spark, rows) == {1: 1, 2: 2, 3: 2}


def test_equal_timestamps_count_rows_already_seen(spark):
    rows = [(1, "s", BASE, "request"), (2, "s", BASE, "request"), (3, "s", BASE, "request")]
    assert run(spark, rows) == {1: 1, 2: 2, 3: 3}


def test_replies_get_counts_but_are_not_counted(spark):
    rows = [(1, "s", BASE, "request"), (2, "s", BASE + timedelta(seconds=1), "reply"),
            (3, "s", BASE + timedelta(seconds=2), "request")]
    assert run(spark, rows) == {1: 1, 2: 1, 3: 2}


def test_random_against_direct_count(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        src = "flood" if rng.random() < 0.5 else rng.choice(["a", "b"])
        ts = BASE + timedelta(milliseconds=rng.randrange(0, 600_000) // 250 * 250)
        rows.append((i, src, ts, "request" if rng.random() < 0.8 else "reply"))
    assert run(spark, rows) == brute(rows)


def test_snapshot_counts_last_minute_before_newest(spark):
    rows = [(1, "a", BASE, "request"), (2, "a", BASE + timedelta(seconds=100), "request"),
            (3, "b", BASE + timedelta(seconds=130), "request"), (4, "c", BASE + timedelta(seconds=10), "request")]
    df = spark.createDataFrame(rows, "line_id long, src_ip string, ts timestamp, type string")
    got = {r["line_id"]: r["count"] for r in window_snapshot(df, "src_ip", "ts", 60).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0}

"""Incidents, floods over midnight, corrected labels and late events against
plain versions, on rows made up for the tests and on the sample tables."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from logwarden.operators import web as parsing
from logwarden.operators.icmp import parse_icmp_capture
from logwarden.plans import icmp, incidents, web

BASE = datetime(2026, 2, 2, 23, 0)


def plain_incidents(alerts, gap):
    by_ip = defaultdict(list)
    for ip, ts, prediction, technique in alerts:
        by_ip[ip].append((ts, prediction, technique))
    out = []
    for ip, own in by_ip.items():
        own.sort()
        groups = [[own[0]]]
        for before, alert in zip(own, own[1:]):
            if alert[0] - before[0] > timedelta(seconds=gap):
                groups.append([])
            groups[-1].append(alert)
        out += [(ip, g[0][0], g[-1][0], len(g), sorted({p for _, p, _ in g}), sorted({t for _, _, t in g})) for g in groups]
    return sorted(out)


COLUMNS = ["ip", "started", "ended", "alerts", "predictions", "technique_ids"]


@pytest.mark.parametrize("gap", [0, 1, 45, 1800])
def test_incidents(spark, gap):
    """One attacker goes on for many slices, with steps exactly as long as the gap and a little longer."""
    choose = random.Random(gap)
    at, alerts = BASE, []
    for _ in range(600):
        at += timedelta(seconds=choose.choice([0, 0.5, gap, gap, gap + 0.000001, gap * 3]))
        alerts.append(("203.0.113.66" if choose.random() < 0.9 else "10.0.0.5", at, *choose.choice([("bypass", "T1"), ("brute force", "T2")])))
    rows = spark.createDataFrame(alerts, "ip string, ts timestamp, prediction string, technique_id string").repartition(5)
    found = sorted(tuple(r) for r in incidents.incidents(rows, gap).select(*COLUMNS).collect())
    assert found == plain_incidents(alerts, gap)


def test_attack_incidents_hold_every_alert(spark, sf001):
    alerts = [tuple(r) for r in incidents.all_alerts(spark, sf001).select("ip", "ts", "prediction", "technique_id").collect()]
    found = incidents.attack_incidents(spark, sf001).collect()
    assert sorted(tuple(r) for r in found) == plain_incidents(alerts, 1800)
    assert sum(r.alerts for r in found) == len(alerts)


def capture(start, line_ids, step=0.3):
    """A flood of one request per step, its lines without a date."""
    return [(n, f"{start + timedelta(seconds=step * k):%H:%M:%S.%f} IP 198.51.100.7 > host-a: ICMP echo request, id 1, seq {k}, length 64", "a.log", k + 1)
            for k, n in enumerate(line_ids)]


@pytest.mark.parametrize("bucket", [1 << 16, 7])
def test_a_flood_over_midnight_counts_as_at_noon(spark, bucket, monkeypatch):
    monkeypatch.setattr(icmp, "LINES_PER_BUCKET", bucket)
    runs = {}
    for name, start in (("midnight", datetime(2026, 2, 2, 23, 59, 20)), ("noon", datetime(2026, 2, 2, 12))):
        rows = spark.createDataFrame(capture(start, range(500)), "line_id long, line string, file_path string, line_no long")
        runs[name] = {r.line_id: (r.day, r["count"], r.prediction) for r in icmp.undated_floods(parse_icmp_capture(rows)).collect()}
    assert {n: c[1:] for n, c in runs["midnight"].items()} == {n: c[1:] for n, c in runs["noon"].items()}
    assert {c[0] for c in runs["noon"].values()} == {0} and [runs["midnight"][n][0] for n in (0, 133, 134, 499)] == [0, 0, 1, 1]
    assert runs["noon"][499] == (0, 201, "Denial of Service")


def test_undated_floods_on_the_sample(spark, sf001):
    """Every packet without a date once, with the day and count of a plain scan in file order."""
    table = spark.read.parquet(f"{sf001}/icmp_capture.parquet").select("line_id", "line", "file_path", "line_no")
    packets = parse_icmp_capture(table).where("parse_ok and ts is null").orderBy("file_path", "line_no", "line_id").collect()
    seconds = lambda t: sum(float(x) * w for x, w in zip(t.split(":"), (3600, 60, 1)))
    expected, day, seen = {}, defaultdict(int), {}
    requests = defaultdict(list)
    for p in packets:
        time = seconds(p.time_of_day)
        day[p.file_path] += time < seen.get(p.file_path, 0)
        seen[p.file_path] = time
        moment, own = round((day[p.file_path] * 86400 + time) * 1e6), requests[p.file_path, p.src_ip]
        if p.type == "request":
            own.append(moment)
        while own and own[0] < moment - 60_000_000:
            own.pop(0)
        expected[p.line_id] = (day[p.file_path], len(own))
    found = {r.line_id: (r.day, r["count"]) for r in icmp.flood_alerts_undated(spark, sf001).collect()}
    assert found == expected and found


def test_corrected_labels(spark, sf001):
    """All differences between the labels of both orders, from clients whose records came out of order."""
    events = parsing.parse_access_strict(spark.read.parquet(f"{sf001}/web_access.parquet"), keep=("shipped_at",))
    rows = events.select("record_id", "ip", "ts", "url", "status").collect()

    def counts(order):
        streak, out = defaultdict(int), {}
        for r in sorted(rows, key=order):
            streak[r.ip] = streak[r.ip] + 1 if r.url == "/vulnerable_login" and r.status == 200 else 0
            out[r.record_id] = streak[r.ip]
        return out

    live, final = counts(lambda r: r.record_id), counts(lambda r: (r.ts, r.record_id))
    changed = {i: (live[i], final[i]) for i in live if (live[i] >= 10) != (final[i] >= 10)}
    found = web.correct_live_labels(spark, sf001).collect()
    assert {r.record_id: (r.live_count, r.final_count) for r in found} == changed and len(found) == len(changed) > 0
    assert all((r.live_label == 3) != (r.final_label == 3) for r in found)

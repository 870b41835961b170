"""Access-log parsing, labelling schemes and login bursts."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logwarden.operators import web

SCHEMA = "record_id long, shipped_at timestamp, agent string, topic string, value string"


def line(ip="10.0.0.7", t="11/Nov/2024:06:25:22 +0000", req="GET /profile?user_id=2 HTTP/1.1",
         status="200", size="528", ref="-", ua="Mozilla/5.0 (X11)", user="-"):
    return f'{ip} - {user} [{t}] "{req}" {status} {size} "{ref}" "{ua}"'


def records(spark, values):
    now = datetime(2026, 2, 2)
    return spark.createDataFrame([(i, now, "proxy-1", "nginx-logs", v) for i, v in enumerate(values)], SCHEMA)


def test_strict_parser_keeps_only_well_formed_lines(spark):
    values = [
        line(),                                              # kept
        line(size="-"),                                      # size must be digits
        line(user="bob"),                                    # user field must be '-'
        line(t="30/Feb/2026:10:00:00 +0100"),                # impossible date
        line(req="get /x http/1.1"),                         # lower-case method
        line(req="GET /x"),                                  # no protocol
        line()[:30],                                         # cut short
        None, "", "%{formatted_message}",
        '{"@timestamp": "2026-02-02T00:00:00Z", "message": "' + line().replace('"', '\\"') + '"}',
        line() + " trailing text",                           # ignored after the agent
        line(t="02/Feb/2026:01:00:00 +0100"),                # offset applied
    ]
    got = {r["record_id"]: r for r in web.parse_access_strict(records(spark, values)).collect()}
    assert sorted(got) == [0, 10, 11, 12]
    assert got[0]["url"] == "/profile?user_id=2" and got[0]["status"] == 200 and got[0]["size"] == 528
    assert got[12]["ts"] == datetime(2026, 2, 2, 0, 0, 0)


def test_loose_parser_splits_version_and_quarantines(spark):
    values = [line(req="GET /a b HTTP/1.1"), line(req="GET /x"), None, "", "junk"]
    rows = {r["record_id"]: r for r in web.parse_access_loose(records(spark, values), keep_unmatched=True).collect()}
    assert rows[0]["url"] == "/a b" and rows[0]["http_version"] == "HTTP/1.1"
    assert rows[1]["url"] == "/x" and rows[1]["http_version"] is None
    assert [rows[i]["reason"] for i in (2, 3, 4)] == ["null_record", "empty_record", "no_match"]


def events(spark, rows):
    return spark.createDataFrame(rows, "record_id long, ip string, ts timestamp, method string, url string, "
                                       "status int, size long, referrer string, user_agent string")


def test_streak_and_served_labels(spark):
    base = datetime(2026, 2, 2)
    rows = [(i, "1.2.3.4", base + timedelta(seconds=i), "POST", "/vulnerable_login", 200, 10, "-", "a")
            for i in range(10)]
    rows.append((10, "1.2.3.4", base + timedelta(seconds=10), "POST", "/vulnerable_login", 302, 10, "-", "a"))
    rows.append((11, "1.2.3.4", base + timedelta(seconds=11), "POST", "/vulnerable_login", 200, 10, "-", "a"))
    rows.append((12, "5.6.7.8", base, "GET", "/profile?user_id=9", 404, 1, "-", "a"))
    rows.append((13, "5.6.7.8", base, "GET", "/profile", 200, 1, "-", "a"))
    got = {r["record_id"]: r for r in web.labelled_events_v2(events(spark, rows)).collect()}
    assert [got[i]["count"] for i in range(12)] == list(range(1, 11)) + [0, 1]
    assert [got[i]["label"] for i in range(12)] == [0] * 9 + [3, 0, 0]
    assert got[12]["label"] == 1 and got[13]["label"] == 2
    assert got[12]["logs"] == "5.6.7.8 GET /profile?user_id=9 404 1 -"
    v1 = {r["record_id"]: r["label"] for r in web.labelled_events_v1(events(spark, rows[12:])).collect()}
    assert v1 == {12: 2, 13: 0}


def test_burst_minutes_are_dropped_whole(spark):
    base = datetime(2026, 2, 2, 10, 0, 0)
    ten = [(i, "a", base + timedelta(seconds=i), "POST", "/vulnerable_login", 200, 1, "-", "x") for i in range(10)]
    eleven = [(100 + i, "b", base + timedelta(seconds=i), "POST", "/vulnerable_login", 200, 1, "-", "x")
              for i in range(11)]
    view = [(200, "b", base + timedelta(seconds=30), "GET", "/", 200, 1, "-", "x")]
    df = events(spark, ten + eleven + view)
    bursts = web.login_bursts(df).collect()
    assert [(r["ip"], r["minute"], r["n"]) for r in bursts] == [("b", base, 11)]
    kept = {r["record_id"] for r in web.drop_burst_minutes(df).collect()}
    assert kept == set(range(10))

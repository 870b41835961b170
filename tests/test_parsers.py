"""Tagged lines, database statements, ICMP captures, packet files and the
error log. All lines are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from logwarden.operators import db, errors, icmp


def test_database_statements_route_and_split(spark):
    values = ["2026-02-04T01:55:34.928845Z\t     10 Query\tSELECT * FROM users WHERE id = 7",
              "2026-02-04T01:55:35.000000Z\t     10 Query\tSELECT * FROM users WHERE id = 7 OR 1=1",
              "2026-02-04T01:55:36.000000Z\t     11 Connect\tu@host",
              "       continuation line", None,
              "2026-02-04T01:55:37.000000Z\t     12 Query\tSELECT a < 5",
              "2026-02-04T01:55:38.000000Z\t     12 Query\tselect 1",
              "2026-02-04T01:55:39.000000Z\t     12 Query\tSELECT a, b,, c",
              "2026-02-30T01:55:39.000000Z\t     12 Query\t   "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value string")
    stmts = db.executed_statements(df)
    assert sorted(r["record_id"] for r in stmts.collect()) == [0, 1, 5, 6, 7, 8]
    bad_date = stmts.filter(F.col("record_id") == 8).first()
    assert bad_date["ts"] is None
    screened = {r["record_id"]: (r["allowed"], r["route"]) for r in db.screen_statements(stmts).collect()}
    assert screened == {0: (True, "Allowlist"), 1: (False, "SQLi"), 5: (False, "XSS"),
                        6: (False, "Unknown"), 7: (False, "SQLi")}
    frags = [r["fragment"] for r in db.split_statements(stmts.filter(F.col("record_id") == 7)).orderBy("pos").collect()]
    assert frags == ["SELECT a", "b", "c"]


def test_icmp_capture_lines(spark):
    lines = ["2026-02-04 12:56:02.012772 IP 10.0.0.50 > host-a: ICMP echo request, id 7, seq 11, length 64",
             "2026-02-04 12:56:02.1 IP host-a > 10.0.0.50: ICMP echo reply, id 7, seq 11, length 64",
             "20:35:29.792554 IP 198.51.100.7 > host-b: ICMP echo request, id 1, seq 7, length 1028",
             "2026-02-04 12:56:03 IP host-a > 10.0.0.50: ICMP echo request, id 7, seq 12, length 64",
             "2026-02-04 12:56:04.0 IP 10.0.0.50 > host-a: ICMP echo req",
             "2026-02-04 12:56:05.0 ARP, Request who-has 10.0.0.1 tell 10.0.0.13, length 28"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: r for r in icmp.parse_icmp_capture(df).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[0]["src_ip"] == "10.0.0.50" and got[0]["dst_host"] == "host-a" and got[0]["seq"] == 11
    assert got[1]["type"] == "reply" and got[1]["src_ip"] == "host-a" and got[1]["dst_host"] == "10.0.0.50"
    assert got[1]["ts"] == datetime(2026, 2, 4, 12, 56, 2, 100000)
    assert got[2]["ts"] is None and got[2]["time_of_day"] == "20:35:29.792554" and got[2]["parse_ok"]
    assert not got[3]["parse_ok"] and got[3]["src_ip"] is None and got[3]["type"] == "request"


def test_packet_json(spark):
    payloads = ['{"timestamp": "04:50:12.288", "dst_host": "host-a", "id": "1", "length": "64", '
                '"type": "request", "seq": 11, "src_ip": "10.0.0.2", "label": 0}',
                '[{"timestamp": "04:50:12.300", "src_host": "host-a", "dst_ip": "10.0.0.2", "type": "reply", '
                '"seq": "11", "label": 0}, {"timestamp": "04:50:13", "src_ip": null, "type": "request"}]',
                '{"timestamp": "04:50:1',
                '{"timestamp": "bad", "src_ip": "10.0.0.3", "type": "request", "label": 1}']
    df = spark.createDataFrame([(i, "train/icmp-2026-02-28-p00.jsonl", p) for i, p in enumerate(payloads)],
                               "line_id long, file_name string, payload string")
    got = {(r["line_id"], r["pos"]): r for r in icmp.parse_packet_json(df).collect()}
    assert sorted(got) == [(0, 0), (1, 0), (3, 0)]
    assert got[(0, 0)]["seq"] == 11 and got[(0, 0)]["ts"] == datetime(2026, 2, 28, 4, 50, 12, 288000)
    assert got[(1, 0)]["src_ip"] == "host-a" and got[(1, 0)]["dst_host"] == "10.0.0.2"
    assert got[(3, 0)]["ts"] is None
    rejects = [r["line_id"] for r in icmp.packet_json_rejects(df).collect()]
    assert rejects == [2]


def test_error_log_lines(spark):
    lines = ["2026/02/06 14:51:48 [error] 30#30: *1 connect() failed, request: \"GET /x#1: y\"",
             "2026/02/02 08:59:29 [notice] 1 signal 17 received",
             "2026/02/02 08:59:29 [notice]",
             "2026/02/02 08:59:29", "", "  \t 2026/02/02   08:59:29\t[warn]  7  spaced   out  "]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r["line_id"]: r for r in errors.parse_error_log(df).collect()}
    assert sorted(got) == [0, 1, 2, 5]
    # The marker is "#1:", found only inside the request text here.
    assert got[0]["event_number"] == "30#30:" and got[0]["message"] == 'y"'
    assert got[1]["event_number"] == "1" and got[1]["message"] == "signal 17 received"
    assert got[2]["event_number"] == "N/A" and got[2]["message"] == "N/A"
    assert got[5]["message"] == "spaced out"
    assert got[1]["structured"] == '"2026/02/02 08:59:29 [notice] 1 #1: signal 17 received",'

"""File readers and writers on small files made up for the tests."""

import glob

from pyspark.sql import types as T

from logwarden.sources import files, sinks


def test_log_lines_numbered_in_file_order(spark, scratch):
    lines_a = [f"a line {i}" for i in range(1, 2001)]
    with open(f"{scratch}/a.log", "w") as fh:
        fh.write("\n".join(lines_a) + "\n")
    with open(f"{scratch}/b.log", "w") as fh:
        fh.write("first\n\nthird\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_log_lines(spark, f"{scratch}/*.log").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["line"]
    assert by_file["a.log"] == {i: f"a line {i}" for i in range(1, 2001)}
    assert by_file["b.log"] == {1: "first", 2: "", 3: "third"}


def test_csv_round_trip_skips_malformed(spark, scratch):
    schema = T.StructType([T.StructField("logs", T.StringType()), T.StructField("label", T.IntegerType())])
    df = spark.createDataFrame([("a, \"quoted\" text", 1), ("multi\nline", 0)], schema)
    sinks.write_csv(df, f"{scratch}/labels")
    with open(f"{scratch}/labels/extra.csv", "w") as fh:
        fh.write("logs,label\nok,2\nbad,not-a-number\n")
    got = sorted(tuple(r) for r in files.read_labelled_csv(spark, f"{scratch}/labels", schema).collect())
    assert got == [("a, \"quoted\" text", 1), ("multi\nline", 0), ("ok", 2)]


def test_jsonl_and_partitioned_alerts(spark, scratch):
    from datetime import datetime
    df = spark.createDataFrame([(1, datetime(2026, 2, 2, 23, 59), "nginx_log", None),
                                (2, datetime(2026, 2, 3, 0, 1), "firewall_log", "x")],
                               "event_id long, received_at timestamp, event_type string, mitre_id string")
    sinks.write_alerts(df, f"{scratch}/alerts")
    back = spark.read.parquet(f"{scratch}/alerts")
    assert sorted((r["event_id"], str(r["date"]), r["event_type"]) for r in back.collect()) == [
        (1, "2026-02-02", "nginx_log"), (2, "2026-02-03", "firewall_log")]
    sinks.write_jsonl(df, f"{scratch}/jsonl")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/jsonl/*.json"))
    assert '"mitre_id":null' in text


def test_topic_records_decode_and_shipper_envelope(spark):
    from logwarden.sources import topics
    # Connector-shaped rows, made up for the test.
    raw = spark.createDataFrame([("nginx-logs", 0, 7, bytearray(b"1.2.3.4 - - [x]"))],
                                "topic string, partition int, offset long, value binary")
    assert topics.decode_records(raw).first()["value"] == "1.2.3.4 - - [x]"
    records = spark.createDataFrame(
        [('{"@timestamp": "2026-02-02T03:11:19.066Z", "message": "a line", "log": {"file": {"path": "/x.log"}}}',),
         ("plain line",), ('{"message": "no path"}',), ("{cut",)], "value string")
    got = [(r["message"], r["path"]) for r in topics.unwrap_shipper(records).collect()]
    assert got == [("a line", "/x.log"), ("plain line", None), ("no path", None), ("{cut", None)]


def test_streams_read_a_file_a_folder_and_rotated_files(spark, sf001, tmp_path):
    from logwarden.sources.tables import read_table, stream_table
    rows = read_table(spark, sf001, "db_log").limit(200).cache()
    rows.coalesce(1).write.parquet(str(tmp_path / "folder" / "db_log.parquet"))
    half = [rows.filter("record_id % 2 = 0"), rows.filter("record_id % 2 = 1")]
    for k, part in enumerate(half):
        part.write.parquet(str(tmp_path / "rotated" / f"db_log-{k}.parquet"))
    (tmp_path / "file").mkdir()
    part, = (tmp_path / "folder" / "db_log.parquet").glob("part-*")
    (tmp_path / "file" / "db_log.parquet").write_bytes(part.read_bytes())
    for shape in ("file", "folder", "rotated"):
        out = str(tmp_path / "out" / shape)
        query = (stream_table(spark, str(tmp_path / shape), "db_log").writeStream.format("parquet")
                 .option("checkpointLocation", str(tmp_path / "ckpt" / shape)).trigger(availableNow=True).start(out))
        query.awaitTermination()
        assert spark.read.parquet(out).exceptAll(rows).isEmpty() and spark.read.parquet(out).count() == rows.count()

"""ICMP capture and packet-file parsing, flood rule and class names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.timefmt import parse_utc_datetime

FLOOD_THRESHOLD = 100

_TOD = r"(\d{2}:\d{2}:\d{2}(?:\.\d+)?)"
_IPV4 = r"(\d+\.\d+\.\d+\.\d+)"
_TAIL = r", id (\d+), seq (\d+), length (\d+)"
# Echo request: IPv4 source, destination up to ': ICMP'.
ECHO_REQUEST = _TOD + r" IP (\S+) > (.+?): ICMP echo request" + _TAIL
# Echo reply: source host without spaces, IPv4 destination.
ECHO_REPLY = _TOD + r" IP (\S+) > " + _IPV4 + r": ICMP echo reply" + _TAIL
# A capture date directly before the time of day at the start of the line.
DATED_PREFIX = r"^(\d{4}-\d{2}-\d{2}) " + _TOD + " IP "


def parse_icmp_capture(capture: DataFrame) -> DataFrame:
    """Echo request and reply lines to typed packets.

    Output: line_id, type, ts, time_of_day, src_ip, dst_host, id, seq, length,
    parse_ok (plus any ``keep`` columns of the input, such as sensor). A
    reply's source is the host it came from. ts is null for lines without a
    date; when the grammar fails every field but line_id and type is null.
    """
    line = F.col("line")
    typed = capture.withColumn(
        "type", F.when(line.contains("echo request"), F.lit("request"))
        .when(line.contains("echo reply"), F.lit("reply"))).filter(F.col("type").isNotNull())
    is_req = F.col("type") == "request"
    pattern_ok = F.when(is_req, line.rlike(ECHO_REQUEST)).otherwise(line.rlike(ECHO_REPLY))
    src_ok = F.when(is_req, F.regexp_extract(line, ECHO_REQUEST, 2).rlike(r"^\d+\.\d+\.\d+\.\d+$")) \
        .otherwise(F.lit(True))

    def grp(i: int) -> Column:
        return F.when(is_req, F.regexp_extract(line, ECHO_REQUEST, i)) \
            .otherwise(F.regexp_extract(line, ECHO_REPLY, i))

    tod = grp(1)
    dated_tod = F.regexp_extract(line, DATED_PREFIX, 2)
    date_text = F.regexp_extract(line, DATED_PREFIX, 1)
    ts = F.when((date_text != "") & (dated_tod == tod), parse_utc_datetime(date_text, tod))
    ok = F.coalesce(pattern_ok & src_ok, F.lit(False))
    fields = {
        "ts": ts,
        "time_of_day": tod,
        "src_ip": grp(2),
        "dst_host": grp(3),
        "id": grp(4).try_cast("int"),
        "seq": grp(5).try_cast("int"),
        "length": grp(6).try_cast("int"),
    }
    extra = [c for c in capture.columns if c not in ("line_id", "line", "type")]
    return typed.select(
        "line_id", "type", *[F.when(ok, v).alias(k) for k, v in fields.items()],
        ok.alias("parse_ok"), *extra)


def flood_prediction(count: Column, threshold: int = FLOOD_THRESHOLD) -> Column:
    """Live flood rule: ``Denial of Service`` when the trailing count reaches
    the threshold, else ``normal``."""
    return F.when(count >= threshold, F.lit("Denial of Service")).otherwise(F.lit("normal"))


def flood_rule_label(count: Column, threshold: int = FLOOD_THRESHOLD) -> Column:
    return F.when(count >= threshold, F.lit(1)).otherwise(F.lit(0))


def validation_class_name(label: Column) -> Column:
    """Flood validation class names."""
    return F.when(label == 1, F.lit("DDoS")).when(label == 0, F.lit("Normal"))


PACKET_FIELDS = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_host", T.StringType()),
    T.StructField("dst_host", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("seq", T.StringType()),
    T.StructField("length", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("label", T.IntegerType()),
])


def _as_array_text(payload: Column) -> Column:
    trimmed = F.trim(payload)
    return F.when(trimmed.startswith("["), trimmed) \
        .when(trimmed.startswith("{"), F.concat(F.lit("["), trimmed, F.lit("]")))


def packet_json_rejects(files: DataFrame) -> DataFrame:
    """Packet-file lines that are not a JSON object or array, with a reason."""
    valid = F.try_parse_json(F.col("payload")).isNotNull()
    shaped = _as_array_text(F.col("payload")).isNotNull()
    reason = F.when(~valid, F.lit("invalid_json")).when(~shaped, F.lit("not_object"))
    return files.select("line_id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def parse_packet_json(files: DataFrame) -> DataFrame:
    """Labelled packet-file lines to one row per packet object.

    Accepts one object or an array of them per line; invalid JSON gives no
    rows. Replies name their source ``src_host`` and client ``dst_ip``; both
    are folded into src_ip / dst_host. Time of day is dated from the file name.
    """
    valid = F.try_parse_json(F.col("payload")).isNotNull()
    arr = F.from_json(_as_array_text(F.col("payload")), T.ArrayType(PACKET_FIELDS))
    exploded = (files.filter(valid)
                .select("line_id", "file_name", F.posexplode(arr).alias("pos", "o"))
                .filter(F.col("o").isNotNull()))
    day = F.regexp_extract(F.col("file_name"), r"icmp-(\d{4}-\d{2}-\d{2})", 1)
    src = F.coalesce(F.col("o.src_ip"), F.col("o.src_host"))
    return (exploded.select(
        "line_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(day != "", parse_utc_datetime(day, F.col("o.timestamp"))).alias("ts"),
        src.alias("src_ip"),
        F.coalesce(F.col("o.dst_host"), F.col("o.dst_ip")).alias("dst_host"),
        F.col("o.type").alias("type"),
        F.col("o.id").try_cast("int").alias("id"),
        F.col("o.seq").try_cast("int").alias("seq"),
        F.col("o.length").try_cast("int").alias("length"),
        F.col("o.label").alias("label"),
        "file_name",
    ).filter(F.col("src_ip").isNotNull()))

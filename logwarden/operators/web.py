"""Access-log parsing and web labelling.

Parsers are whole-table column expressions: a cheap regex test filters first,
then each field is extracted and typed with ``try_`` functions so malformed
input gives nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions import patterns
from logwarden.functions.timefmt import parse_access_time, utc_floor, utc_minute
from logwarden.operators.scan import keyed_streak

LOGIN_URL = "/vulnerable_login"
# Width of the time buckets of per-client scans.
STREAK_BUCKET_SECONDS = 60
SUSPICIOUS_STATUSES = (500, 403, 404, 405)

# Web detector classes, by label id.
WEB_LABEL_NAMES = {0: "normal", 1: "suspicious status", 2: "bypass", 3: "brute force"}


def shipped_line(value: Column) -> Column:
    """The log line of a shipped record: the record itself, or the ``message``
    field when the shipper wrapped it in a JSON envelope."""
    return F.when(value.rlike(r"^\s*\{"), F.get_json_object(value, "$.message")).otherwise(value)


def _extract(line: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(line, pattern, idx)


def parse_access_strict(web_access: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep well-formed access lines with a valid time, typed.

    Output: record_id, ip, ts, method, url, status, size, referrer, user_agent
    (plus the ``keep`` columns of the input).
    """
    p = patterns.ACCESS_STRICT
    lines = (web_access.select("record_id", *keep, shipped_line(F.col("value")).alias("_line"))
             .filter(F.col("_line").rlike(p)))
    parsed = lines.select(
        "record_id", *keep,
        _extract(F.col("_line"), p, 1).alias("ip"),
        parse_access_time(_extract(F.col("_line"), p, 2)).alias("ts"),
        _extract(F.col("_line"), p, 3).alias("method"),
        _extract(F.col("_line"), p, 4).alias("url"),
        _extract(F.col("_line"), p, 6).try_cast("int").alias("status"),
        _extract(F.col("_line"), p, 7).try_cast("bigint").alias("size"),
        _extract(F.col("_line"), p, 8).alias("referrer"),
        _extract(F.col("_line"), p, 9).alias("user_agent"),
    )
    return parsed.filter(F.col("ts").isNotNull() & F.col("size").isNotNull())


def parse_access_loose(web_access: DataFrame, keep_unmatched: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ingest parser: the first access record found anywhere in the line.

    url is the request up to its last space when the last token starts with
    ``HTTP/`` (that token is http_version), else the whole request.
    ts is null when the date is impossible; time_text keeps the original text. With ``keep_unmatched`` the
    result also holds rejected records, with a ``reason`` and null fields.
    ``keep`` names further columns of the input to keep.
    """
    p = patterns.ACCESS_LOOSE
    line = shipped_line(F.col("value"))
    base = web_access.select("record_id", *keep, F.col("value"), line.alias("_line"))
    matched = F.coalesce(F.col("_line").rlike(p), F.lit(False))
    request = _extract(F.col("_line"), p, 4)
    last_token = F.regexp_extract(request, r"(?:^|\s)(\S*)$", 1)
    has_version = F.regexp_extract(request, r" (\S*)$", 1).startswith("HTTP/")
    url = F.when(has_version, F.regexp_extract(request, r"^(.*) \S*$", 1)).otherwise(request)
    fields = [
        _extract(F.col("_line"), p, 1).alias("ip"),
        parse_access_time(_extract(F.col("_line"), p, 2)).alias("ts"),
        _extract(F.col("_line"), p, 2).alias("time_text"),
        _extract(F.col("_line"), p, 3).alias("method"),
        url.alias("url"),
        F.when(has_version, last_token).alias("http_version"),
        _extract(F.col("_line"), p, 5).try_cast("int").alias("status"),
        _extract(F.col("_line"), p, 6).try_cast("bigint").alias("size"),
        _extract(F.col("_line"), p, 7).alias("referrer"),
        _extract(F.col("_line"), p, 8).alias("user_agent"),
    ]
    if not keep_unmatched:
        return base.filter(matched).select("record_id", *keep, *fields)
    reason = (F.when(F.col("value").isNull(), F.lit("null_record"))
              .when(F.col("value") == "", F.lit("empty_record"))
              .when(~matched, F.lit("no_match")))
    out = base.select("record_id", *keep, reason.alias("reason"), *[
        F.when(matched, f) for f in fields])
    return out.toDF("record_id", *keep, "reason", "ip", "ts", "time_text", "method", "url",
                    "http_version", "status", "size", "referrer", "user_agent")


def web_feature_text(ip: Column, method: Column, url: Column, status: Column, size: Column,
                     referrer: Column) -> Column:
    """The text the web models read: six fields joined by single spaces."""
    return F.concat_ws(" ", ip, method, url, status.cast("string"), size.cast("string"), referrer)


def is_suspicious_status(status: Column) -> Column:
    return status.isin(*SUSPICIOUS_STATUSES)


def is_bypass_strict(referrer: Column, url: Column) -> Column:
    """No referrer and a profile lookup by numeric user id."""
    return (referrer == "-") & url.rlike(r"/profile\?user_id=\d")


def is_bypass_loose(referrer: Column, url: Column) -> Column:
    """No referrer and any profile page."""
    return (referrer == "-") & url.contains("/profile")


def is_failed_login(url: Column, status: Column) -> Column:
    """A login post answered 200: the form came back, so the login failed
    (a successful login redirects)."""
    return (url == LOGIN_URL) & (status == 200)


def failed_login_streak(events: DataFrame, key: str = "ip", order: tuple = ("ts", "record_id"),
                        bucket: Column | None = None, out: str = "count") -> DataFrame:
    """Per client, in ``order``: consecutive failed logins up to and including
    each event; any other event resets it to 0. No time limit.

    The scan is bucketed by UTC minute of ``ts``: a task holds one client's
    minute of traffic, however much of the table that client sends (see
    :mod:`logwarden.operators.scan`).
    """
    if bucket is None:
        bucket = utc_floor(F.col("ts"), STREAK_BUCKET_SECONDS)
    return keyed_streak(events, [key], [F.col(c) for c in order], bucket,
                        is_failed_login(F.col("url"), F.col("status")), out)


def label_v2(count: Column, status: Column, referrer: Column, url: Column,
             threshold: int = 10) -> Column:
    """Served scheme: brute force 3, else suspicious status 1, else bypass 2, else 0."""
    return (F.when(count >= threshold, F.lit(3))
            .when(is_suspicious_status(status), F.lit(1))
            .when(is_bypass_loose(referrer, url), F.lit(2))
            .otherwise(F.lit(0)))


def label_v1(status: Column, referrer: Column, url: Column) -> Column:
    """First scheme: strict bypass 2, else suspicious status 1, else 0."""
    return (F.when(is_bypass_strict(referrer, url), F.lit(2))
            .when(is_suspicious_status(status), F.lit(1))
            .otherwise(F.lit(0)))


def web_label_name(label: Column) -> Column:
    """Web class id to its detector name; ``unknown`` otherwise."""
    m = F.create_map(*[x for k, v in WEB_LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, label), F.lit("unknown"))


def labelled_events_v2(events: DataFrame, threshold: int = 10) -> DataFrame:
    """Streak and served-scheme label for parsed access events.

    Output: record_id, ip, ts, method, url, status, size, referrer, user_agent,
    logs, count, label.
    """
    streaks = failed_login_streak(events)
    return (streaks
            .withColumn("label", label_v2(F.col("count"), F.col("status"), F.col("referrer"),
                                          F.col("url"), threshold))
            .withColumn("logs", web_feature_text(F.col("ip"), F.col("method"), F.col("url"),
                                                 F.col("status"), F.col("size"), F.col("referrer"))))


def login_bursts(events: DataFrame, threshold: int = 10) -> DataFrame:
    """(ip, UTC minute) pairs with more than ``threshold`` login hits.

    A partial + final aggregation: a hot client is combined map-side first.
    """
    return (events.groupBy("ip", utc_minute(F.col("ts")).alias("minute"))
            .agg(F.count_if(F.col("url") == LOGIN_URL).alias("n"))
            .filter(F.col("n") > threshold))


def drop_burst_minutes(events: DataFrame, threshold: int = 10) -> DataFrame:
    """Remove every event of an (ip, minute) holding more than ``threshold``
    login hits, whatever each event's own url."""
    w = Window.partitionBy("ip", "_minute")
    return (events.withColumn("_minute", utc_minute(F.col("ts")))
            .withColumn("_logins", F.count_if(F.col("url") == LOGIN_URL).over(w))
            .filter(F.col("_logins") <= threshold)
            .drop("_minute", "_logins"))


def labelled_events_v1(events: DataFrame, threshold: int = 10) -> DataFrame:
    """First scheme: burst minutes dropped, then labels 2 / 1 / 0."""
    kept = drop_burst_minutes(events, threshold)
    return (kept.withColumn("label", label_v1(F.col("status"), F.col("referrer"), F.col("url")))
            .withColumn("logs", web_feature_text(F.col("ip"), F.col("method"), F.col("url"),
                                                 F.col("status"), F.col("size"), F.col("referrer"))))


def flat_web_line(events: DataFrame) -> Column:
    """Space-joined flat line of an ingested access event (null fields skipped):
    ip, original time text, method, url, http_version, status, size, referrer,
    agent. Needs the ``time_text`` column of :func:`parse_access_loose`."""
    return F.concat_ws(" ", "ip", "time_text", "method", "url", "http_version",
                       F.col("status").cast("string"), F.col("size").cast("string"),
                       "referrer", "user_agent")

"""Proxy error-log parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.text import strip, tokens

MARK = "#1:"


def parse_error_log(lines: DataFrame) -> DataFrame:
    """Error-log lines to date, time, level, event number and message.

    Lines of fewer than three tokens are skipped. With a ``#1:`` marker the
    event number is the fourth token before it and the message is the text up
    to any second marker; otherwise token 4 and the rest, ``N/A`` if absent.
    """
    t = tokens(F.col("line"))
    has_mark = F.col("line").contains(MARK)
    parts = F.split(F.col("line"), MARK, -1)
    before = tokens(F.get(parts, 0))
    event = F.when(has_mark, F.get(before, 3)) \
        .otherwise(F.coalesce(F.get(t, 3), F.lit("N/A")))
    rest = F.slice(t, 5, 1 << 30)
    message = F.when(has_mark, strip(F.get(parts, 1))) \
        .otherwise(F.when(F.size(t) > 4, F.array_join(rest, " ")).otherwise(F.lit("N/A")))
    out = (lines.withColumn("_t", t)
           .filter(F.size("_t") >= 3)
           .filter(~has_mark | (F.size(before) >= 4))
           .select("line_id",
                   F.get(F.col("_t"), 0).alias("date"),
                   F.get(F.col("_t"), 1).alias("time"),
                   F.get(F.col("_t"), 2).alias("level"),
                   event.alias("event_number"),
                   message.alias("message")))
    structured = F.concat(F.lit('"'), F.concat_ws(" ", "date", "time", "level", "event_number",
                                                  F.lit(MARK), "message"), F.lit('",'))
    return out.withColumn("structured", structured)

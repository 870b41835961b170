"""Database general-log parsing, statement screening and splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions import patterns
from logwarden.functions.text import strip
from logwarden.functions.timefmt import parse_iso_instant


def parse_db_log(db_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """General-log records to (record_id, ts_text, ts, thread_id, command,
    sql_query), and the ``keep`` columns of the input; records that do not
    match give no row."""
    p = patterns.DB_GENERAL
    v = F.col("value")
    return (db_log.filter(F.coalesce(v.rlike(p), F.lit(False)))
            .select("record_id", *keep,
                    F.regexp_extract(v, p, 1).alias("ts_text"),
                    parse_iso_instant(F.regexp_extract(v, p, 1)).alias("ts"),
                    F.regexp_extract(v, p, 2).try_cast("bigint").alias("thread_id"),
                    F.regexp_extract(v, p, 3).alias("command"),
                    F.regexp_extract(v, p, 4).alias("sql_query")))


def executed_statements(db_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only ``Query`` commands (case matters): connects, quits, banners,
    continuation lines and cut records are dropped."""
    return parse_db_log(db_log, keep).filter(F.col("command") == "Query")


def flat_db_line(ts_text: Column, sql_query: Column) -> Column:
    """``TS statement`` line handed to the tagging stage."""
    return F.concat(ts_text, F.lit(" "), sql_query)


def parse_flat_db(lines: DataFrame, line: str = "flat") -> DataFrame:
    """Flat ``TS statement`` lines back to ts and statement, with parse_ok."""
    p = patterns.FLAT_DB
    ok = F.coalesce(F.col(line).rlike(p), F.lit(False))
    return lines.select(
        "*",
        F.when(ok, parse_iso_instant(F.regexp_extract(F.col(line), p, 1))).alias("ts"),
        F.when(ok, F.regexp_extract(F.col(line), p, 2)).alias("sql_query"),
        ok.alias("parse_ok"))


def is_allowed(statement: Column) -> Column:
    """Full, case-sensitive match of a user lookup by numeric id."""
    return F.coalesce(statement.rlike(patterns.ALLOWED_LOOKUP), F.lit(False))


def route(statement: Column) -> Column:
    """Scorer route: Allowlist, else XSS on ``<``, else SQLi on upper-case
    SELECT or INSERT, else Unknown."""
    return (F.when(is_allowed(statement), F.lit("Allowlist"))
            .when(statement.contains("<"), F.lit("XSS"))
            .when(statement.contains("SELECT") | statement.contains("INSERT"), F.lit("SQLi"))
            .otherwise(F.lit("Unknown")))


def screen_statements(statements: DataFrame) -> DataFrame:
    """Stripped, non-empty statements with allow-list flag and route."""
    s = statements.withColumn("statement", strip(F.col("sql_query"))).filter(F.col("statement") != "")
    return s.withColumn("allowed", is_allowed(F.col("statement"))) \
        .withColumn("route", route(F.col("statement")))


def split_statements(statements: DataFrame) -> DataFrame:
    """One row per stripped, non-empty comma-separated fragment, with its
    position among the kept fragments."""
    pieces = F.filter(F.transform(F.split(F.col("sql_query"), ","), strip), lambda x: x != "")
    return statements.select("record_id", F.posexplode(pieces).alias("pos", "fragment")) \
        .withColumn("pos", F.col("pos").cast("int"))

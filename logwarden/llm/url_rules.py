"""Allow and block lists for URLs, with DataFrame functions only.

A rule is a host with all its subdomains and the beginning of a path. A URL
may fit any rule named by an ending of its host and a beginning of its path.
These possible names are looked up in a blocked Bloom filter of the listed
ones, a word of 64 bits each; the few that pass are joined with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words in the filter, at most: 512 KB. A longer list only passes more names on to the join.
WORDS = 1 << 16
# Bits set for each name, all in one word.
BITS = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first :// up to /, ? or #, in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(name: Column) -> Column:
    """The name's bits within its word."""
    hashed = F.xxhash64(name, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(BITS):
        at = F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return bits


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    ``rules`` has host, path and verdict; the rule with the longest name (host
    and path) wins, and of equal ones the last verdict by name. Where none
    fits, rule is null and verdict is ``default``. A null URL or one without
    :// has an empty host and path. Columns of these names are replaced.
    """
    spark = pages.sparkSession
    listed = (rules.select(F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("name"), F.length("path").alias("length"), "verdict")
              .where("name is not null and name != ''"))
    words = 1 << min(WORDS.bit_length() - 1, (listed.count() // 4).bit_length())
    word = lambda name: F.pmod(F.xxhash64(name), F.lit(words))
    filled = listed.groupBy(word(F.col("name")).alias("id")).agg(F.bit_or(_bits(F.col("name"))).alias("bits"))
    table = (spark.range(words).join(filled, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
             .select(F.col("all.bits")))
    lengths = listed.agg(F.collect_set("length"))

    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    labels = F.split("host", r"\.")
    names = (judged.select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                                                 lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))).alias("end"))
             .select("host", "path", "end", F.explode(lengths.scalar()).alias("length")).where("length <= length(path)")
             .select("host", "path", F.concat("end", F.expr("substring(path, 1, length)")).alias("name")))
    bits = _bits(F.col("name"))
    possible = names.where(F.element_at(table.scalar(), (word(F.col("name")) + 1).cast("int")).bitwiseAND(bits) == bits)
    fitting = (possible.join(listed.drop("length"), "name").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("name"), "name", "verdict")).alias("best"))
               .select("host", "path", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict")))
    return (judged.join(fitting, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
            .select(*judged.columns, "rule", "verdict"))

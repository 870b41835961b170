"""Message-topic sources and sinks.

The topic functions use Spark's Kafka connector, which must be on the
classpath of the cluster; the decoding step works on any DataFrame shaped
like the connector's rows (binary ``key``/``value``, ``topic``, ``partition``,
``offset``), so it is testable without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a topic as a stream of decoded records."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return decode_records(raw)


def decode_records(raw: DataFrame) -> DataFrame:
    """Connector rows to (topic, partition, offset, value text). The offset
    within its partition is the record's stable order key."""
    return raw.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def write_topic(records: DataFrame, servers: str, checkpoint: str):
    """Stream records with ``topic`` and ``value`` to the topic each names;
    records naming none are dropped. gzip-compressed, acks=1."""
    routed = records.filter(F.col("topic").isNotNull()).select("topic", F.col("value").cast("binary").alias("value"))
    return (routed.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("kafka.compression.type", "gzip").option("kafka.acks", "1")
            .option("checkpointLocation", checkpoint).start())


SHIPPER_ENVELOPE = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("log", T.StructType([T.StructField("file", T.StructType([T.StructField("path", T.StringType())]))])),
])


def unwrap_shipper(records: DataFrame, value: str = "value") -> DataFrame:
    """The shipper's JSON envelope as (shipped_ts, message, path); records that
    are not an envelope keep their text as the message."""
    env = F.from_json(F.col(value), SHIPPER_ENVELOPE)
    is_env = F.col(value).rlike(r"^\s*\{") & F.try_parse_json(F.col(value)).isNotNull()
    return records.select(
        "*",
        F.when(is_env, F.try_to_timestamp(env["@timestamp"], F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
        .alias("shipped_ts"),
        F.when(is_env, env["message"]).otherwise(F.col(value)).alias("message"),
        F.when(is_env, env["log"]["file"]["path"]).alias("path"))

"""Message topics: decoding records, rendering messages, and the Kafka connector.

Records follow the Kafka source schema (``key``, ``value``, ``topic``,
``partition``, ``offset``, ...), or any DataFrame with ``offset`` and
``value``. Redeliveries (the same offset seen again) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_records(records: DataFrame, start: str = "earliest") -> DataFrame:
    """(offset, value as text) per distinct offset, from the earliest or the latest position.

    Reading a finished topic from ``latest`` yields only records that arrive
    after the start (past each partition's last offset), so nothing.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    part = F.col("partition") if "partition" in records.columns else F.lit(0)
    recs = records.select(part.alias("_part"), "offset", F.col("value").cast("string").alias("value"))
    decoded = recs.dropDuplicates(["_part", "offset"])
    if start == "latest":
        # One row per topic partition: small and bounded, so broadcast.
        ends = recs.groupBy("_part").agg(F.max("offset").alias("_end"))
        decoded = decoded.join(F.broadcast(ends), "_part").filter(F.col("offset") > F.col("_end"))
    return decoded.select("offset", "value")


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               streaming: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", start).load())


def as_messages(df: DataFrame, value: str, order: str = "seq") -> DataFrame:
    """Messages in the Kafka sink schema: no key, the text value, the source arrival number as a header."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.array(F.struct(F.lit(order).alias("key"), F.col(order).cast("string").cast("binary").alias("value"))).alias("headers"),
    )


def messages_written(messages: DataFrame, order: str = "seq") -> DataFrame:
    """(order, value) of messages as written, from their header and value."""
    h = F.filter("headers", lambda x: x["key"] == order)[0]["value"]
    return messages.select(h.cast("string").cast("long").alias(order), F.col("value").cast("string").alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish messages to Kafka; a stream needs a checkpoint and is at-least-once."""
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None

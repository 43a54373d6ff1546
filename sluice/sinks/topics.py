"""Message topics: publish ``key``/``value`` rows with Spark's Kafka writer
(batch) or stream sink.  Needs the Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_topic(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Publish the ``key`` (optional) and ``value`` columns of ``df``."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stream_to_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                    options: dict[str, str] | None = None):
    """Start a streaming query publishing ``key``/``value`` rows to a topic."""
    writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()


def round_robin(df: DataFrame, partitions: int, by: str = "seq") -> DataFrame:
    """Add the ``partition`` column the topic writer honours, spreading
    messages evenly over ``partitions`` by a hash of ``by`` (a record id), so
    a retried task sends each message to the same partition again."""
    return df.withColumn("partition", F.pmod(F.xxhash64(by), F.lit(partitions)).cast("int"))

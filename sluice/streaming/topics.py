"""Topic ingestion as a stream: typed sensor readings from a JSON or CSV topic,
with unreadable messages written to a quarantine table.  Each micro-batch
writes both outputs to folders named by batch id, so a replayed batch
rewrites its own files.  Every message lands, however far its partition is
behind; ``read_landed`` removes the copies of messages delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.sources import topics

DECODERS = {"json": topics.json_sensor_readings, "csv": topics.csv_sensor_readings}


def start_topic_ingest(messages: DataFrame, kind: str, readings_path: str, quarantine_path: str,
                       checkpoint: str, topic: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Decode a stream of topic messages (``topic, partition, offset,
    timestamp, value``) into readings and quarantined messages."""
    decode = DECODERS[kind]

    def write(batch: DataFrame, batch_id: int) -> None:
        ok, bad = decode(batch, topic) if topic else decode(batch)
        ok.write.mode("overwrite").parquet(f"{readings_path}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a stream has written to ``path``, each message once: copies
    are equal in all columns, the message's partition and offset among them."""
    return spark.read.parquet(path).drop("batch_id").distinct()

"""Topic messages that count once, however often and however late they are delivered.

A message is known by its topic, partition and offset.  The state holds the offsets that were
seen as ranges, so a partition without gaps takes two numbers, whatever its length; no
time limit is needed to forget old ones.  A partition's offsets are cut into blocks, which
spread over tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from sluice.session import keyed_state_store, work_dir
from sluice.sources.tables import read_table_stream, table_path
from sluice.sources.topics import json_sensor_readings
from sluice.streaming.relay import relay_stream
from sluice.streaming.sinks import folded, start_batches, summed

#: Offsets of a partition whose ranges lie in one entry of the state.
BLOCK_OFFSETS = 1 << 20
_BLOCK = "_block"


def add_offset(ranges: list[int], offset: int) -> bool:
    """Add ``offset`` to ``ranges``, the ascending begins and (exclusive) ends of what was
    seen.  False if it is in there already."""
    at = bisect_right(ranges, offset)
    if at % 2:
        return False
    joins_left, joins_right = at > 0 and ranges[at - 1] == offset, at < len(ranges) and ranges[at] == offset + 1
    ranges[at - joins_left:at + joins_right] = [offset] * (not joins_left) + [offset + 1] * (not joins_right)
    return True


class _FirstDeliveries(StatefulProcessor):
    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "ranges array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ranges = list(self.seen.get()[0]) if self.seen.exists() else []
        for row in rows:
            if add_offset(ranges, row["offset"]):
                yield Row(*self.columns)(*[row[c] for c in self.columns])
        self.seen.update((ranges,))

    def close(self) -> None:
        pass


def first_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of a stream of one topic whose ``partition`` and ``offset`` came for the first time."""
    block = F.concat_ws("/", "partition", F.floor(F.col("offset") / BLOCK_OFFSETS))
    return rows.withColumn(_BLOCK, block).groupBy(_BLOCK).transformWithState(
        _FirstDeliveries(rows.columns), rows.schema, "Update", "None")


def start_topic_totals(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the number of readings and the sum of their levels per sensor in ``sink``, from a
    stream of messages of the JSON topic."""
    readings, _ = json_sensor_readings(messages)
    once = first_deliveries(readings.where("id is not null").select("partition", "offset", "id", "vc"))

    def added(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id").agg(F.count("*").alias("cnt"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))

    with keyed_state_store(messages.sparkSession):
        return start_batches(once, added, ["id"], summed, sink, checkpoint, available_now)


def topic_totals(spark: SparkSession, sink: str) -> DataFrame:
    return folded(spark, sink, ["id"], summed, "id string, cnt bigint, vc_sum bigint")


def topic_sensor_count_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live totals per sensor over the messages read as a stream."""
    run = work_dir(spark, "topic-totals")
    messages = read_table_stream(spark, table_path(base_dir, "topic_messages"), "topic_messages")
    start_topic_totals(messages, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return topic_totals(spark, f"{run}/sink")


def start_relay(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str, sensor: str = "sensor_1",
                available_now: bool = False) -> StreamingQuery:
    """Continuous insert-select of one sensor's readings from the CSV topic into the topic
    folder ``output``: ``key``, the partition and offset that the message came from, and ``value``.

    A batch that runs again rewrites its own folder, and a message that is delivered
    again is not relayed again, so each one arrives once.
    """
    relayed = first_deliveries(relay_stream(spark, messages, sensor))

    def write(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(F.concat_ws("-", "partition", "offset").alias("key"), "value")
        named.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = relayed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    with keyed_state_store(spark):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()

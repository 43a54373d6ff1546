"""Continuous jobs built from Spark's own streaming operators: a SQL relay
between topics, a window join of two streams, event-time timers counted per
key, gap sessions, and side outputs written per micro-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.topics import relay_sql
from sluice.sources import topics


def relay_stream(spark: SparkSession, messages: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """The continuous insert-select: readable CSV-topic readings of one
    sensor, as ``partition, offset, value`` CSV text, through Spark SQL over
    a streaming temporary view."""
    readings, _ = topics.csv_sensor_readings(messages)
    view = f"sensor_csv_stream_{uuid.uuid4().hex[:8]}"
    readings.createOrReplaceTempView(view)
    relayed = spark.sql(relay_sql(view), args={"sensor": sensor})
    spark.catalog.dropTempView(view)
    return relayed


def with_watermark_once(df: DataFrame, time_col: str, delay: str) -> DataFrame:
    """``df`` with a watermark on ``time_col`` unless it already carries one
    (a stream may define its watermark only once)."""
    if "spark.watermarkDelayMs" in df.schema[time_col].metadata:
        return df
    return df.withWatermark(time_col, delay)


def window_join_stream(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                       size: str = "20 seconds", delay: str = "1 minute") -> DataFrame:
    """Stream-stream inner join of rows with equal ``key`` in the same
    tumbling window; both sides carry a watermark so join state expires."""
    lw = with_watermark_once(left, left_time, delay).withColumn("window_start", F.window(left_time, size).start)
    rw = with_watermark_once(right, right_time, delay).withColumn("window_start", F.window(right_time, size).start)
    return lw.join(rw, [key, "window_start"])


def event_timer_stream(readings: DataFrame, delay_ms: int = 5000, disorder: str = "1 minute") -> DataFrame:
    """Timers at ``ts + delay`` per sensor, emitted once the watermark passes
    them (append mode); equal timers merge and count their setters."""
    timed = readings.withColumn("timer_at", F.timestamp_millis(F.col("ts") + F.lit(delay_ms)))
    return (timed.withWatermark("timer_at", disorder).groupBy("id", "timer_at")
            .agg(F.count(F.lit(1)).alias("setters"))
            .select("id", F.unix_millis("timer_at").alias("timer_ts"), "setters"))


def session_stream(readings: DataFrame, time_col: str, gap: str, disorder: str = "1 minute") -> DataFrame:
    """Per-sensor gap sessions of a stream (append mode: a session is emitted
    once the watermark passes its end)."""
    return (readings.withWatermark(time_col, disorder)
            .groupBy("id", F.session_window(time_col, gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"), "cnt"))


def start_side_outputs(flagged: DataFrame, main_path: str, alert_path: str, checkpoint: str,
                       flag: str = "alert", available_now: bool = False) -> StreamingQuery:
    """Write every row to the main output and flagged rows to the alert
    output, both from one micro-batch (folders named by batch id)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{main_path}/batch_id={batch_id}")
            batch.where(F.col(flag)).write.mode("overwrite").parquet(f"{alert_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = flagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def window_fold_stream(readings: DataFrame, size: str = "20 seconds", disorder: str = "1 minute") -> DataFrame:
    """Per sensor and arrival-time window of a stream, the left fold (first
    level minus all later ones) and the last reading's time, emitted once the
    watermark passes the window (append mode)."""
    rows = readings.where(F.col("vc").isNotNull()).withWatermark("arrived_at", disorder)
    vc = F.col("vc").cast("long")
    return (rows.groupBy("id", F.window("arrived_at", size).alias("w"))
            .agg(F.max_by("ts", "seq").alias("last_ts"), (2 * F.min_by(vc, "seq") - F.sum(vc)).alias("folded"))
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "last_ts", "folded"))

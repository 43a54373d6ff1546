"""Live totals of the shop click log and of app marketing events.

Both are streaming aggregates without a watermark: no row is too late to count,
and state grows with the number of visitors and of channels, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.session import work_dir
from sluice.sources.tables import read_table_stream, table_path
from sluice.streaming.sinks import latest_by_key, start_upserts


def start_site_traffic(clicks: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep each visitor's number of page views in ``sink``."""
    views = clicks.where(F.col("behavior") == "pv").groupBy("user_id").agg(F.count("*").alias("views"))
    return start_upserts(views, ["user_id"], sink, checkpoint, available_now)


def site_traffic(spark: SparkSession, sink: str) -> DataFrame:
    """Page views and exact unique visitors so far, in one row."""
    visitors = latest_by_key(spark, sink, ["user_id"], ["views"], "user_id bigint, views bigint")
    return visitors.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("pv"), F.count("*").alias("uv"))


def site_traffic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live page views and unique visitors over the click log read as a stream."""
    run = work_dir(spark, "site-traffic")
    clicks = read_table_stream(spark, table_path(base_dir, "user_behavior"), "user_behavior")
    start_site_traffic(clicks, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return site_traffic(spark, f"{run}/sink")


def start_channel_behavior(events: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the number of events of each channel and behavior in ``sink``."""
    counts = events.groupBy("channel", "behavior").agg(F.count("*").alias("cnt"))
    return start_upserts(counts, ["channel", "behavior"], sink, checkpoint, available_now)


def channel_behavior(spark: SparkSession, sink: str) -> DataFrame:
    """Events per channel and behavior so far; a null channel has no label."""
    counts = latest_by_key(spark, sink, ["channel", "behavior"], ["cnt"], "channel string, behavior string, cnt bigint")
    return counts.select("channel", "behavior", F.concat("channel", F.lit("_"), "behavior").alias("label"), "cnt")


def channel_behavior_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live marketing counts over the marketing events read as a stream."""
    run = work_dir(spark, "channel-behavior")
    events = read_table_stream(spark, table_path(base_dir, "marketing_events"), "marketing_events")
    start_channel_behavior(events, f"{run}/sink", f"{run}/checkpoint", available_now=True).awaitTermination()
    return channel_behavior(spark, f"{run}/sink")

"""Jobs over the shop click log (``user_behavior``) and app marketing events
(``marketing_events``): page views, unique visitors, hourly reports, top
items and channel counts.  Behaviour and channel values are compared exactly
(no case folding or trimming)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.functions.timecols import hour_start_from_ms, hour_start_from_seconds
from sluice.operators.patterns import global_index
from sluice.operators.scan import BUCKET, Running, add_bucket, running
from sluice.sources.tables import read_table

#: Relative standard deviation of the distinct-count sketch: a 1 % standard
#: error keeps hourly estimates well inside a 5 % error bound.
APPROX_LOG2_BUCKETS = 14


def page_views(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Rows of the click log whose behaviour is exactly 'pv'."""
    rows = read_table(spark, base_dir, "user_behavior", "behavior", *columns)
    return rows.where(F.col("behavior") == "pv").select(*columns)


def page_view_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views, copies included."""
    return page_views(spark, base_dir, "seq").agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEW_TOTAL_SQL = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"


def page_view_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running page-view count at every page view in arrival order."""
    views = page_views(spark, base_dir, "seq")
    return global_index(views, ["seq"], "pv_so_far").select("seq", "pv_so_far")


PAGE_VIEW_RUNNING_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS pv_so_far FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitors_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return page_views(spark, base_dir, "user_id").agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_TOTAL_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running exact distinct-visitor count at every page view in arrival order.

    A user's first page view is found by a grouped ``min`` (partially
    aggregated, so a crawler holding a large share of rows costs nothing
    extra) and flagged by a join on the unique ``seq``; the count is a
    bucketed running sum of the flags.
    """
    views = add_bucket(page_views(spark, base_dir, "seq", "user_id"), ["seq"])
    firsts = views.groupBy("user_id").agg(F.min("seq").alias("_first_seq")).select(
        F.col("_first_seq").alias("seq"), F.lit(1).alias("_first"))
    flagged = views.join(firsts, "seq", "left").withColumn("_first", F.coalesce("_first", F.lit(0)))
    scanned = running(flagged, [], ["seq"], [Running("uv_so_far", "sum", F.col("_first").cast("long"))],
                      bucket=BUCKET)
    return scanned.select("seq", "uv_so_far")


UNIQUE_VISITORS_RUNNING_SQL = """
WITH v AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT min(seq) AS seq FROM v GROUP BY user_id)
SELECT v.seq, CAST(sum(CASE WHEN f.seq IS NULL THEN 0 ELSE 1 END)
       OVER (ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv_so_far
FROM v LEFT JOIN f ON v.seq = f.seq
"""


def hourly_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact unique visitors per UTC hour of event time."""
    views = page_views(spark, base_dir, "user_id", "timestamp")
    hourly = views.groupBy(hour_start_from_seconds("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
    return hourly.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "pv", "uv")


HOURLY_PV_UV_SQL = """
SELECT to_timestamp(0) + to_microseconds(h * 1000000) AS window_start,
       to_timestamp(0) + to_microseconds((h + 3600) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, "timestamp" - "timestamp" % 3600 AS h FROM user_behavior WHERE behavior = 'pv')
GROUP BY h
"""


def unique_visitors_hourly_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct page-view users per UTC hour from a fixed-size
    HyperLogLog sketch per hour (memory does not grow with the users)."""
    views = page_views(spark, base_dir, "user_id", "timestamp")
    hourly = views.groupBy(hour_start_from_seconds("timestamp").alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", APPROX_LOG2_BUCKETS)).cast("double").alias("uv_estimate"))
    return hourly.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "uv_estimate")


def top_items_hourly(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per UTC hour, the ``k`` most viewed items (ties to the smaller id).
    The rank filter is a window group limit, applied before the shuffle."""
    views = page_views(spark, base_dir, "item_id", "timestamp")
    counts = views.groupBy(hour_start_from_seconds("timestamp").alias("window_start"), "item_id").agg(
        F.count(F.lit(1)).alias("pv"))
    w = Window.partitionBy("window_start").orderBy(F.col("pv").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    return ranked.select("window_start", F.col("rnk").cast("int"), "item_id", "pv")


TOP_ITEMS_HOURLY_SQL = """
SELECT to_timestamp(0) + to_microseconds(h * 1000000) AS window_start, CAST(rnk AS INTEGER) AS rnk, item_id, pv
FROM (SELECT h, item_id, pv, row_number() OVER (PARTITION BY h ORDER BY pv DESC, item_id) AS rnk
      FROM (SELECT "timestamp" - "timestamp" % 3600 AS h, item_id, count(*) AS pv
            FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2))
WHERE rnk <= 3
"""


def channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per exact (channel, behaviour), labelled
    ``channel_behavior``."""
    rows = read_table(spark, base_dir, "marketing_events", "channel", "behavior")
    counts = rows.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("channel", "behavior", F.concat("channel", F.lit("_"), "behavior").alias("label"), "cnt")


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, channel || '_' || behavior AS label, count(*) AS cnt
FROM marketing_events GROUP BY channel, behavior
"""


def channel_behavior_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per exact (channel, behaviour) and UTC hour."""
    rows = read_table(spark, base_dir, "marketing_events", "channel", "behavior", "timestamp")
    return rows.groupBy("channel", "behavior", hour_start_from_ms("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"))


CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT channel, behavior, to_timestamp(0) + to_microseconds(("timestamp" - "timestamp" % 3600000) * 1000) AS window_start,
       count(*) AS cnt
FROM marketing_events GROUP BY channel, behavior, "timestamp" - "timestamp" % 3600000
"""


def purchase_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with its buyer's latest install of the app at or before it.

    Installs and purchases form one timeline per user; a scan carries the last
    install along, so a busy user's timeline spreads over many tasks.
    """
    installs = read_table(spark, base_dir, "marketing_events", "seq", "user_id", "behavior", "channel", "timestamp")
    purchases = read_table(spark, base_dir, "user_behavior", "seq", "user_id", "item_id", "behavior", "timestamp")
    install = F.struct(F.col("seq").alias("install_seq"), "channel")
    timeline = installs.where("behavior = 'install'").select(
        "user_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_side"), "seq", install.alias("_install"))
    timeline = timeline.unionByName(purchases.where("behavior = 'buy'").select(
        "user_id", (F.col("timestamp") * 1000).alias("_t"), F.lit(1).alias("_side"), "seq", "item_id"),
        allowMissingColumns=True)
    credited = running(timeline, ["user_id"], ["_t", "_side", "seq"], [Running("_last", "last", F.col("_install"))])
    return credited.where("_side = 1").select("seq", "user_id", "item_id", "_last.install_seq", "_last.channel")


PURCHASE_CHANNEL_ATTRIBUTION_SQL = """
WITH i AS (SELECT user_id, "timestamp" AS t, seq, channel FROM marketing_events WHERE behavior = 'install'
           QUALIFY row_number() OVER (PARTITION BY user_id, "timestamp" ORDER BY seq DESC) = 1),
b AS (SELECT seq, user_id, item_id, "timestamp" * 1000 AS t FROM user_behavior WHERE behavior = 'buy')
SELECT b.seq, b.user_id, b.item_id, i.seq AS install_seq, i.channel
FROM b ASOF LEFT JOIN i ON b.user_id = i.user_id AND b.t >= i.t
"""

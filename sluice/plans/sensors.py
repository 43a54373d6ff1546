"""Jobs over typed sensor readings (``sensor_readings``): keyed projections,
group aggregates, running state per sensor, top-k, string work on sensor
ids, SQL over a view, time attributes, timers, alerts and patterns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.strings import code_point_length, slice_code_points, split_drop_trailing
from sluice.operators import alerts, patterns, running
from sluice.sources.tables import read_table

ALERT_DELAY_MS = 5_000
ALERT_DELAY_US = 5_000_000


def readings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings", *columns)


# --- projections, side outputs and time attributes -------------------------

def keyed_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the grouping key (the sensor id) with the water level.
    Stateless, so no shuffle."""
    return readings(spark, base_dir, "seq", "id", "vc").select("seq", F.col("id").alias("key"), "vc")


KEYED_PROJECT_SQL = "SELECT seq, id AS key, vc FROM sensor_readings"


def high_level_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading, flagged ``alert`` when its level is above 5; the alert
    output is the flagged rows (:func:`sluice.operators.alerts.split_outputs`)."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    return alerts.side_output_flag(rows, F.col("vc") > 5)


HIGH_LEVEL_SIDE_OUTPUT_SQL = """
SELECT seq, id, ts, vc, coalesce(vc > 5, false) AS alert FROM sensor_readings
"""


def time_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with an event-time column ``rt`` (from epoch milliseconds) and
    a processing-time column ``pt`` (the stored arrival time)."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc", "arrived_at")
    return rows.select("seq", "id", "ts", "vc", F.timestamp_millis("ts").alias("rt"),
                       F.col("arrived_at").alias("pt"))


TIME_ATTRIBUTES_SQL = """
SELECT seq, id, ts, vc, to_timestamp(0) + to_microseconds(ts * 1000) AS rt, arrived_at AS pt
FROM sensor_readings
"""


# --- group aggregates --------------------------------------------------------

def sensor_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and water-level sum per sensor (partial then final aggregation)."""
    rows = readings(spark, base_dir, "id", "vc")
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                  F.sum(F.col("vc").cast("long")).alias("vc_sum"))


SENSOR_COUNT_SUM_SQL = """
SELECT id, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY id
"""


def sql_over_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the readings as a temporary view and sum levels per sensor in SQL."""
    view = f"readings_{uuid.uuid4().hex[:8]}"
    readings(spark, base_dir, "id", "vc").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM {view} GROUP BY id")


SUM_PER_SENSOR_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY id"


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the time of the last arrival, the level total and the rows."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    return running.last_write_fold(rows, "id", "seq", "ts", "vc")


ROLLING_REDUCE_SQL = """
SELECT id, arg_max(ts, seq) AS last_ts, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS rows
FROM sensor_readings GROUP BY id
"""


# --- running state per sensor ---------------------------------------------------

def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the level sum so far at every reading."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    return running.running_totals(rows, "id", "seq", "vc").select(
        "seq", "id", F.col("run_sum").alias("vc_sum"))


RUNNING_SUM_SQL = """
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the average level so far at every reading."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    totals = running.running_totals(rows, "id", "seq", "vc")
    return totals.select("seq", "id", (F.col("run_sum") / F.col("run_rows")).cast("double").alias("vc_avg"))


RUNNING_AVG_SQL = """
SELECT seq, id, avg(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_avg
FROM sensor_readings WHERE vc IS NOT NULL
"""


def jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its sensor's previous level and an alert when the
    level moved by more than 10."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    return running.jump_flags(rows, "id", "seq", "vc", 10).select(
        "seq", "id", "ts", "vc", "prev_vc", "alert")


JUMP_ALERT_SQL = """
SELECT seq, id, ts, vc, prev_vc, coalesce(abs(vc - prev_vc) > 10, false) AS alert
FROM (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
      FROM sensor_readings WHERE vc IS NOT NULL)
"""


def sensor_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retract/add changelog of each sensor's running level sum."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    return running.retract_changelog(rows, "id", "seq", "vc").select("id", "seq", "is_add", "vc_sum")


SENSOR_SUM_CHANGELOG_SQL = """
WITH r AS (
  SELECT id, seq, vc,
         CAST(sum(vc) OVER w AS BIGINT) AS s, row_number() OVER w AS n
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, seq, true AS is_add, s AS vc_sum FROM r WHERE n = 1 OR vc <> 0
UNION ALL
SELECT id, seq, false AS is_add, s - vc AS vc_sum FROM r WHERE n > 1 AND vc <> 0
"""


def first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the seq and ts of the first reading of its
    (sensor, level) pair; a null level is one value."""
    rows = readings(spark, base_dir, "seq", "id", "vc", "ts")
    return running.first_seen(rows, ["id", "vc"], "seq", ["ts"]).select(
        "seq", "id", "vc", "first_seq", "first_ts")


FIRST_SEEN_SQL = """
SELECT seq, id, vc,
       first_value(seq) OVER w AS first_seq, first_value(ts) OVER w AS first_ts
FROM sensor_readings
WINDOW w AS (PARTITION BY id, vc ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def first_seen_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first reading of each (sensor, level) pair."""
    rows = readings(spark, base_dir, "seq", "id", "vc", "ts")
    return running.first_rows(rows, ["id", "vc"], "seq", ["ts"]).select("id", "vc", "seq", "ts")


FIRST_SEEN_DEDUP_SQL = """
SELECT id, vc, min(seq) AS seq, arg_min(ts, seq) AS ts FROM sensor_readings GROUP BY id, vc
"""


def running_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its three highest levels so far at every reading."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    return running.running_top_k(rows, "id", "seq", "vc", 3).select(
        "seq", "id", F.col("topk").alias("top3"))


def top2_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, its two highest levels with ranks 1 and 2."""
    rows = readings(spark, base_dir, "id", "vc")
    return running.top_k_per_key(rows, "id", "vc", 2).select("id", "vc", F.col("rnk").cast("int"))


TOP2_PER_SENSOR_SQL = """
SELECT id, vc, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rnk
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rnk <= 2
"""


# --- sensor id strings -----------------------------------------------------------

def distinct_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir, "id").distinct()


def sensor_id_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of each sensor id in code points."""
    return distinct_ids(spark, base_dir).select("id", code_point_length("id").alias("id_len"))


SENSOR_ID_LENGTH_SQL = """
SELECT DISTINCT id, CAST(length(id) AS INTEGER) AS id_len FROM sensor_readings
"""


def sensor_id_slice(spark: SparkSession, base_dir: str, start: int = 7, end: int = 12) -> DataFrame:
    """Code points ``start`` to ``end - 1`` of each sensor id, clipped."""
    return distinct_ids(spark, base_dir).select("id", slice_code_points("id", start, end).alias("part"))


SENSOR_ID_SLICE_SQL = """
SELECT DISTINCT id, substring(id, 8, 5) AS part FROM sensor_readings
"""


def sensor_id_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor id split on '_' with trailing empty parts dropped."""
    return distinct_ids(spark, base_dir).select("id", split_drop_trailing("id", "_").alias("parts"))


def sensor_id_split_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor id joined with the parts of its own split, one row per part."""
    ids = distinct_ids(spark, base_dir)
    return ids.select("id", F.posexplode(split_drop_trailing("id", "_")).alias("pos", "word")).select(
        "id", "pos", "word", code_point_length("word").alias("word_len"))


# --- timers, alerts and patterns -------------------------------------------------

def event_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time timers 5 s after each reading, one per sensor and time."""
    rows = readings(spark, base_dir, "id", "ts")
    return alerts.event_timers(rows, "id", "ts", ALERT_DELAY_MS)


EVENT_TIMER_SQL = """
SELECT id, ts + 5000 AS timer_ts, count(*) AS setters FROM sensor_readings GROUP BY id, ts + 5000
"""


def rising_alert_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 s of arrival time."""
    rows = readings(spark, base_dir, "seq", "id", "vc", "arrived_at")
    fired = alerts.rising_alerts(rows, "id", ["seq"], F.unix_micros("arrived_at"), "seq", "vc",
                                 ALERT_DELAY_US)
    return fired.select(F.col("_key").alias("id"), F.timestamp_micros("_deadline").alias("alert_time"),
                        "set_seq")


def rising_alert_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 s of event time."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    fired = alerts.rising_alerts(rows, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", ALERT_DELAY_MS)
    return fired.select(F.col("_key").alias("id"), F.timestamp_millis("_deadline").alias("alert_time"),
                        "set_seq")


def rising_alert_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert for each run of rises that lasts over 5 s of event time, so a
    long rise does not repeat its alarm."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    fired = alerts.rising_alerts_once(rows, "id", ["ts", "seq"], F.col("ts"), "seq", "vc", ALERT_DELAY_MS)
    return fired.select(F.col("_key").alias("id"), F.timestamp_millis("_deadline").alias("alert_time"),
                        "set_seq")


RISING_ALERT_ONCE_SQL = """
WITH o AS (SELECT id, ts, seq, coalesce(vc <= lag(vc) OVER (PARTITION BY id ORDER BY ts, seq), false) AS fell
           FROM sensor_readings WHERE vc IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN fell THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o),
f AS (SELECT * FROM r WHERE NOT fell QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY ts, seq) = 1)
SELECT f.id, to_timestamp(0) + to_microseconds((f.ts + 5000) * 1000) AS alert_time, f.seq AS set_seq
FROM f LEFT JOIN r AS ended ON ended.fell AND ended.id = f.id AND ended.run = f.run + 1
WHERE ended.ts IS NULL OR f.ts + 5000 < ended.ts
"""


def sensor_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feed of level-jump alerts and sustained event-time rises."""
    jumps = jump_alert(spark, base_dir).where("alert").select(
        F.lit("jump").alias("kind"), "seq", "id", F.timestamp_millis("ts").alias("alert_time"))
    rises = rising_alert_event_time(spark, base_dir).select(
        F.lit("rising").alias("kind"), F.col("set_seq").alias("seq"), "id", "alert_time")
    return jumps.unionByName(rises)


def pattern_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directly consecutive readings in event-time order that both come from
    sensor_1."""
    rows = readings(spark, base_dir, "seq", "id", "ts")
    pairs = patterns.adjacent_pairs(rows, ["ts", "seq"], F.col("id") == "sensor_1", ["seq", "ts"])
    return pairs.select("first_seq", "second_seq", "first_ts", "second_ts")


PATTERN_NEXT_SQL = """
SELECT seq AS first_seq, next_seq AS second_seq, ts AS first_ts, next_ts AS second_ts FROM (
  SELECT seq, ts, id, lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts,
         lead(id) OVER w AS next_id
  FROM sensor_readings WINDOW w AS (ORDER BY ts, seq))
WHERE id = 'sensor_1' AND next_id = 'sensor_1'
"""


def pattern_repeat_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """One to three sensor_1 readings followed directly by a level-30 reading,
    matched greedily."""
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc")
    return patterns.greedy_repeat_then(rows, ["ts", "seq"], "seq", F.col("id") == "sensor_1",
                                       F.coalesce(F.col("vc") == 30, F.lit(False)), 3)


PATTERN_REPEAT_GREEDY_SQL = """
WITH o AS (
  SELECT seq, id = 'sensor_1' AS is_a, coalesce(vc = 30, false) AS is_b,
         lead(seq) OVER (ORDER BY ts, seq) AS n_seq,
         lead(coalesce(vc = 30, false)) OVER (ORDER BY ts, seq) AS n_b,
         lead(id = 'sensor_1') OVER (ORDER BY ts, seq) AS n_a
  FROM sensor_readings),
a AS (
  SELECT seq, n_seq, n_a, n_b,
         lag(seq, 1) OVER (ORDER BY ts, seq) AS p1, lag(seq, 2) OVER (ORDER BY ts, seq) AS p2
  FROM sensor_readings s JOIN o USING (seq) WHERE o.is_a)
SELECT [seq]::BIGINT[] AS a_seqs, 1 AS a_count, n_seq AS b_seq FROM a WHERE n_b AND NOT n_a
UNION ALL
SELECT [p1, seq]::BIGINT[], 2, n_seq FROM a WHERE n_b AND NOT n_a AND p1 IS NOT NULL
UNION ALL
SELECT [p2, p1, seq]::BIGINT[], 3, n_seq FROM a WHERE n_b AND p2 IS NOT NULL
"""


SENSOR_ID_SPLIT_SQL = """
SELECT DISTINCT id,
       CASE WHEN id = '' THEN ['']
            WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(id, '_'), '_') END AS parts
FROM sensor_readings
"""

SENSOR_ID_SPLIT_LATERAL_SQL = """
WITH s AS (SELECT DISTINCT id,
       CASE WHEN id = '' THEN ['']
            WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(id, '_'), '_') END AS parts
     FROM sensor_readings)
SELECT id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word, CAST(length(parts[i]) AS INTEGER) AS word_len
FROM s, generate_series(1, len(parts)) AS g(i)
"""


def write_side_outputs(spark: SparkSession, base_dir: str, main_path: str, alert_path: str) -> None:
    """Write every reading to the main output and readings above level 5 to
    the alert output (one pass, the flagged rows cached for both writes)."""
    flagged = high_level_side_output(spark, base_dir).persist()
    try:
        main, alert_rows = alerts.split_outputs(flagged)
        main.write.mode("overwrite").parquet(main_path)
        alert_rows.write.mode("overwrite").parquet(alert_path)
    finally:
        flagged.unpersist()


def write_rising_alerts(spark: SparkSession, base_dir: str, main_path: str, alert_path: str) -> None:
    """Pass every reading through to the main output and write the
    processing-time rising alerts to a separate output."""
    readings(spark, base_dir).write.mode("overwrite").parquet(main_path)
    rising_alert_processing_time(spark, base_dir).write.mode("overwrite").parquet(alert_path)

"""Window jobs over sensor readings: event-time windows with watermarks and
late-data rules, sessions, processing-time windows on the stored arrival
time, count windows, window folds and a window join with a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions import udfs
from sluice.functions.strings import code_point_length
from sluice.operators import windows
from sluice.operators.joins import window_join as join_in_windows
from sluice.operators.windows import WINDOW_END, WINDOW_START, ms_window_columns
from sluice.plans.sensors import readings
from sluice.sources.lines import parse_sensor_lines
from sluice.sources.tables import read_table
from sluice.sources.topics import json_sensor_readings

SECOND_MS = 1000
DISORDER_MS = 2000


def _counted(spark, base_dir, size_ms, slide_ms=None, delay_ms=0, lateness_ms=0,
             columns=("seq", "id", "ts", "vc")) -> DataFrame:
    rows = readings(spark, base_dir, *columns)
    return windows.counted_rows(rows, "seq", "ts", size_ms, slide_ms, delay_ms, lateness_ms)


def _window_counts(counted: DataFrame) -> DataFrame:
    return (counted.groupBy("id", WINDOW_START, WINDOW_END).agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", *ms_window_columns(), "cnt"))


# --- event-time windows with watermarks ------------------------------------

def tumbling_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time counts per sensor with a watermark that assumes ordered
    timestamps (delay 0 plus 1 ms); readings for closed windows are dropped."""
    return _window_counts(_counted(spark, base_dir, 5 * SECOND_MS, delay_ms=1))


TUMBLING_IN_ORDER_SQL = """
WITH m AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
                  ts - ts % 5000 AS ws FROM sensor_readings)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end, count(*) AS cnt
FROM m WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY id, ws
"""


def tumbling_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time counts per sensor allowing 2 s of disorder."""
    return _window_counts(_counted(spark, base_dir, 5 * SECOND_MS, delay_ms=DISORDER_MS + 1))


TUMBLING_OUT_OF_ORDER_SQL = """
WITH m AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  ts - ts % 5000 AS ws FROM sensor_readings)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end, count(*) AS cnt
FROM m WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY id, ws
"""


def sensor_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings that the 5 s, 2 s-disorder window job drops as late: one
    row per dropped reading with its window and the watermark at its arrival.
    Together with :func:`tumbling_out_of_order` it accounts for every row."""
    rows = readings(spark, base_dir, "seq", "id", "ts")
    marked = windows.with_watermark(rows, "seq", "ts", DISORDER_MS + 1)
    placed = windows.assign_windows(marked, "ts", 5 * SECOND_MS)
    late = placed.where(F.col(windows.WM) >= F.col(WINDOW_END) - 1)
    return late.select("seq", "id", "ts", *ms_window_columns(), F.col(windows.WM).alias("watermark"))


SENSOR_LATE_ROWS_SQL = """
WITH m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  ts - ts % 5000 AS ws FROM sensor_readings)
SELECT seq, id, ts, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end, wm AS watermark
FROM m WHERE wm >= ws + 5000 - 1
"""


def tumbling_field_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time level sums per sensor, other fields from the window's
    first counted reading."""
    counted = _counted(spark, base_dir, 5 * SECOND_MS, delay_ms=DISORDER_MS + 1)
    return (counted.groupBy("id", WINDOW_START, WINDOW_END)
            .agg(F.min_by("ts", "seq").alias("ts"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
            .select("id", *ms_window_columns(), "ts", "vc_sum"))


TUMBLING_FIELD_SUM_SQL = """
WITH m AS (SELECT id, seq, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  ts - ts % 5000 AS ws FROM sensor_readings)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end,
       arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM m WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY id, ws
"""


def sliding_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """6 s event-time windows sliding by 3 s per sensor, 2 s of disorder."""
    return _window_counts(_counted(spark, base_dir, 6 * SECOND_MS, 3 * SECOND_MS, DISORDER_MS + 1))


SLIDING_EVENT_TIME_SQL = """
WITH m AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
           FROM sensor_readings),
w AS (SELECT id, wm, ts - ts % 3000 AS ws FROM m
      UNION ALL SELECT id, wm, ts - ts % 3000 - 3000 AS ws FROM m)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 6000) * 1000) AS window_end, count(*) AS cnt
FROM w WHERE wm IS NULL OR wm < ws + 6000 - 1 GROUP BY id, ws
"""


def table_tumble_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relational 2 s tumbling window: level sum per sensor, 2 s of disorder."""
    counted = _counted(spark, base_dir, 2 * SECOND_MS, delay_ms=DISORDER_MS + 1)
    return (counted.groupBy("id", WINDOW_START, WINDOW_END)
            .agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))
            .select("id", *ms_window_columns(), "vc_sum"))


TABLE_TUMBLE_SUM_SQL = """
WITH m AS (SELECT id, vc, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
                  ts - ts % 2000 AS ws FROM sensor_readings)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 2000) * 1000) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM m WHERE wm IS NULL OR wm < ws + 2000 - 1 GROUP BY id, ws
"""


def sensor_window_late_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed sensor lines to 5 s event-time counts per sensor with 2 s of
    disorder and 10 s of allowed lateness: late rows inside the allowance
    still count, later ones are dropped."""
    lines = read_table(spark, base_dir, "sensor_lines", "line_id", "value")
    valid, _ = parse_sensor_lines(lines)
    counted = windows.counted_rows(valid, "line_id", "ts", 5 * SECOND_MS, None, DISORDER_MS + 1, 10_000)
    return _window_counts(counted)


SENSOR_WINDOW_LATE_COUNTS_SQL = """
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM sensor_lines),
c AS (SELECT line_id, f[1] AS id,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
             CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc
      FROM p WHERE len(f) >= 3),
v AS (SELECT * FROM c WHERE id <> '' AND ts IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT id, ts, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
             ts - ts % 5000 AS ws FROM v)
SELECT id, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end, count(*) AS cnt
FROM m WHERE wm IS NULL OR wm < ws + 5000 - 1 + 10000 GROUP BY id, ws
"""


# --- windows that count every row ------------------------------------------------

def window_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of all sensors together in 5 s event-time windows."""
    rows = readings(spark, base_dir, "ts")
    w = F.window(F.timestamp_millis("ts"), "5 seconds")
    return rows.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


WINDOW_ALL_SQL = """
SELECT to_timestamp(0) + to_microseconds((ts - ts % 5000) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ts - ts % 5000 + 5000) * 1000) AS window_end, count(*) AS cnt
FROM sensor_readings GROUP BY ts - ts % 5000
"""


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC minute of event time: rows and min/max/avg level."""
    rows = readings(spark, base_dir, "id", "ts", "vc")
    w = F.window(F.timestamp_millis("ts"), "1 minute")
    return rows.groupBy("id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
        F.avg("vc").alias("vc_avg")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "cnt", "vc_min", "vc_max", "vc_avg")


SENSOR_WINDOW_STATS_SQL = """
SELECT id, to_timestamp(0) + to_microseconds((ts - ts % 60000) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((ts - ts % 60000 + 60000) * 1000) AS window_end,
       count(*) AS cnt, min(vc) AS vc_min, max(vc) AS vc_max, avg(vc) AS vc_avg
FROM sensor_readings GROUP BY id, ts - ts % 60000
"""


def _arrival_windows(spark, base_dir, duration: str, slide: str | None = None) -> DataFrame:
    rows = readings(spark, base_dir, "seq", "id", "ts", "vc", "arrived_at")
    w = F.window("arrived_at", duration, slide) if slide else F.window("arrived_at", duration)
    return rows.withColumn("w", w)


def tumbling_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings in 10 s windows of arrival time."""
    rows = _arrival_windows(spark, base_dir, "10 seconds")
    return rows.groupBy("id", "w").agg(F.count(F.lit(1)).alias("cnt")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


TUMBLING_PROCESSING_TIME_SQL = """
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 10000000) AS window_end, count(*) AS cnt
FROM (SELECT id, epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000 AS ws FROM sensor_readings)
GROUP BY id, ws
"""


def sliding_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, readings in 20 s arrival-time windows sliding by 10 s."""
    rows = _arrival_windows(spark, base_dir, "20 seconds", "10 seconds")
    return rows.groupBy("id", "w").agg(F.count(F.lit(1)).alias("cnt")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


SLIDING_PROCESSING_TIME_SQL = """
WITH b AS (SELECT id, epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000 AS s FROM sensor_readings),
w AS (SELECT id, s AS ws FROM b UNION ALL SELECT id, s - 10000000 AS ws FROM b)
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 20000000) AS window_end, count(*) AS cnt
FROM w GROUP BY id, ws
"""


def window_aggregate_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the level sum in 30 s arrival-time windows (incremental:
    partial sums are combined before the shuffle)."""
    rows = _arrival_windows(spark, base_dir, "30 seconds")
    return rows.groupBy("id", "w").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc_sum")


WINDOW_AGGREGATE_SUM_SQL = """
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 30000000) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 30000000 AS ws FROM sensor_readings)
GROUP BY id, ws
"""


class WindowLevels(udfs.Accumulator):
    """Window process function with incremental state: it sees every row of
    a window (``add``) and the key and bounds (``emit``), and returns the row
    count and the level sum.  Its state merges, so a busy window is combined
    per task before the shuffle instead of being buffered whole."""

    state_schema = "rows bigint, vc_sum bigint, present bigint"

    def create(self):
        return [0, 0, 0]

    def add(self, acc, values):
        levels = values.dropna()
        return [acc[0] + len(values), acc[1] + int(levels.sum()), acc[2] + len(levels)]

    def merge(self, a, b):
        return [a[0] + b[0], a[1] + b[1], a[2] + b[2]]

    def to_state(self, acc):
        return tuple(acc)

    def from_state(self, state):
        return [int(x) for x in state]

    def emit(self, key, acc):
        sensor, start, end = key
        return [(sensor, start, end, acc[0], acc[1] if acc[2] else None)]


def window_process_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 30 s arrival-time window, a function over the key, the
    window bounds and all of the window's rows; it counts them and sums the
    levels."""
    rows = _arrival_windows(spark, base_dir, "30 seconds").select(
        "id", F.unix_micros("w.start").alias("window_start"), F.unix_micros("w.end").alias("window_end"), "vc")
    # Bounds go through Python as numbers; as local times, two could look the same.
    schema = "id string, window_start bigint, window_end bigint, rows bigint, vc_sum bigint"
    found = udfs.aggregate(rows, ["id", "window_start", "window_end"], "vc", WindowLevels(), schema)
    return found.withColumns({c: F.timestamp_micros(c) for c in ("window_start", "window_end")})


WINDOW_PROCESS_SUM_SQL = """
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 30000000) AS window_end, count(*) AS rows,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 30000000 AS ws FROM sensor_readings)
GROUP BY id, ws
"""


def window_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 20 s arrival-time window, a left fold in arrival order:
    the first level minus all later ones, with the last reading's time.  The
    fold is linear, so it reduces to ``2 * first - sum`` and stays a partial
    aggregate."""
    rows = _arrival_windows(spark, base_dir, "20 seconds").where(F.col("vc").isNotNull())
    return rows.groupBy("id", "w").agg(
        F.max_by("ts", "seq").alias("last_ts"),
        (2 * F.min_by(F.col("vc").cast("long"), "seq") - F.sum(F.col("vc").cast("long"))).alias("folded")
    ).select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "last_ts", "folded")


WINDOW_FOLD_SQL = """
SELECT id, to_timestamp(0) + to_microseconds(ws) AS window_start,
       to_timestamp(0) + to_microseconds(ws + 20000000) AS window_end,
       arg_max(ts, seq) AS last_ts, CAST(2 * arg_min(vc, seq) - sum(vc) AS BIGINT) AS folded
FROM (SELECT id, seq, ts, vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 20000000 AS ws
      FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY id, ws
"""


# --- sessions ---------------------------------------------------------------------

def _session_rows(sessions: DataFrame, to_ts) -> DataFrame:
    return sessions.select("id", to_ts(F.col("start")).alias("window_start"),
                           to_ts(F.col("end")).alias("window_end"), "cnt")


def session_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than 5 s."""
    rows = readings(spark, base_dir, "seq", "id", "ts")
    found = windows.sessions(rows, ["id"], "ts", F.lit(5 * SECOND_MS).cast("long"), "seq")
    return _session_rows(found, F.timestamp_millis)


SESSION_EVENT_TIME_SQL = """
WITH f AS (SELECT id, ts, seq, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 5000 THEN 0 ELSE 1 END AS n
           FROM sensor_readings),
s AS (SELECT id, ts, sum(n) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f)
SELECT id, to_timestamp(0) + to_microseconds(min(ts) * 1000) AS window_start,
       to_timestamp(0) + to_microseconds((max(ts) + 5000) * 1000) AS window_end, count(*) AS cnt
FROM s GROUP BY id, k
"""


def session_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, arrival-time sessions closed by a gap of more than 5 s."""
    rows = readings(spark, base_dir, "seq", "id", "arrived_at").withColumn("_t", F.unix_micros("arrived_at"))
    found = windows.sessions(rows, ["id"], "_t", F.lit(5_000_000).cast("long"), "seq")
    return _session_rows(found, F.timestamp_micros)


SESSION_PROCESSING_TIME_SQL = """
WITH f AS (SELECT id, seq, epoch_us(arrived_at) AS t,
           CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY id ORDER BY arrived_at, seq)
                <= 5000000 THEN 0 ELSE 1 END AS n
           FROM sensor_readings),
s AS (SELECT id, t, sum(n) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f)
SELECT id, to_timestamp(0) + to_microseconds(min(t)) AS window_start,
       to_timestamp(0) + to_microseconds(max(t) + 5000000) AS window_end, count(*) AS cnt
FROM s GROUP BY id, k
"""


def session_dynamic_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, arrival-time sessions whose gap in seconds is the length of
    the sensor id."""
    rows = readings(spark, base_dir, "seq", "id", "arrived_at").withColumn("_t", F.unix_micros("arrived_at"))
    gap = code_point_length("id").cast("long") * 1_000_000
    found = windows.sessions(rows, ["id"], "_t", gap, "seq")
    return _session_rows(found, F.timestamp_micros)


SESSION_DYNAMIC_GAP_SQL = """
WITH f AS (SELECT id, seq, epoch_us(arrived_at) AS t, length(id) * 1000000 AS g,
           CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY id ORDER BY arrived_at, seq)
                <= length(id) * 1000000 THEN 0 ELSE 1 END AS n
           FROM sensor_readings),
s AS (SELECT id, t, g, sum(n) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM f)
SELECT id, to_timestamp(0) + to_microseconds(min(t)) AS window_start,
       to_timestamp(0) + to_microseconds(max(t) + max(g)) AS window_end, count(*) AS cnt
FROM s GROUP BY id, k
"""


# --- count windows ----------------------------------------------------------------

def count_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the level sum over each full group of 5 consecutive readings."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    return windows.count_windows_tumbling(rows, ["id"], "seq", 5, "vc").select(
        "id", "window_no", "first_seq", "last_seq", "vc_sum")


COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT id, seq, vc, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 + 1 AS window_no
           FROM sensor_readings)
SELECT id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, window_no HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, at every second reading, the level sum over the last up to
    5 readings."""
    rows = readings(spark, base_dir, "seq", "id", "vc")
    return windows.count_windows_sliding(rows, ["id"], "seq", 5, 2, "vc").select(
        "id", "seq", "rows", "vc_sum")


COUNT_WINDOW_SLIDING_SQL = """
SELECT id, seq, rows, vc_sum FROM (
  SELECT id, seq, row_number() OVER w0 AS n, count(*) OVER w AS rows, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
  FROM sensor_readings
  WINDOW w0 AS (PARTITION BY id ORDER BY seq),
         w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
WHERE n % 2 = 0
"""


# --- window join with the JSON topic ------------------------------------------------

def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings joined with JSON-topic readings of the same sensor in the same
    20 s processing-time window (arrival time on one side, broker time on
    the other)."""
    a = readings(spark, base_dir, "seq", "id", "ts", "vc", "arrived_at").select(
        F.col("seq").alias("a_seq"), "id", F.col("ts").alias("a_ts"), F.col("vc").alias("a_vc"), "arrived_at")
    messages = read_table(spark, base_dir, "topic_messages", "topic", "partition", "offset",
                          "timestamp", "value")
    decoded, _ = json_sensor_readings(messages, keep=("timestamp",))
    b = decoded.where(F.col("id").isNotNull()).select(
        F.col("partition").alias("b_partition"), F.col("offset").alias("b_offset"), "id",
        F.col("vc").alias("b_vc"), F.col("timestamp").alias("b_time"))
    joined = join_in_windows(a, b, "id", "arrived_at", "b_time", 20)
    return joined.select("a_seq", "b_partition", "b_offset", "id", "a_ts",
                         (F.col("a_vc").cast("long") + F.col("b_vc").cast("long")).alias("vc_total"),
                         "window_start")


WINDOW_JOIN_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", try(decode(value)) AS t
           FROM topic_messages WHERE topic = 'sensor_json'),
d AS (SELECT partition, "offset", "timestamp", t FROM m WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
b AS (SELECT partition AS b_partition, "offset" AS b_offset,
             CASE WHEN json_type(t, '$.id') = 'VARCHAR' THEN t ->> '$.id' END AS id,
             CASE WHEN json_type(t, '$.vc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(t ->> '$.vc' AS INTEGER) END AS b_vc,
             epoch_us("timestamp") - epoch_us("timestamp") % 20000000 AS ws
      FROM d),
a AS (SELECT seq AS a_seq, id, ts AS a_ts, vc AS a_vc, epoch_us(arrived_at) - epoch_us(arrived_at) % 20000000 AS ws
      FROM sensor_readings)
SELECT a_seq, b_partition, b_offset, a.id, a_ts, CAST(a_vc AS BIGINT) + CAST(b_vc AS BIGINT) AS vc_total,
       to_timestamp(0) + to_microseconds(a.ws) AS window_start
FROM a JOIN b ON a.id = b.id AND a.ws = b.ws
"""

"""Event-time window counts over a stream of readings.

:func:`start_late_window_counts` reports a window once it has ended: a timer fires when the
watermark reaches the window's end.  A late row updates the count until the allowance
has passed as well; then the window's state is cleared, and later rows are dropped.  The
batch job :func:`sluice.plans.sensor_windows.sensor_window_late_counts` gives the same counts
on a complete input.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from sluice.session import keyed_state_store
from sluice.sources.lines import parse_sensor_lines, read_landed_lines
from sluice.streaming.corrections import with_clock
from sluice.streaming.sinks import latest_by_key, start_upserts


def window_counts(readings: DataFrame, size: str, slide: str | None = None, disorder_ms: int = 0,
                  lateness_ms: int = 0, keys: tuple[str, ...] = ("id",), event_ms: str = "ts") -> DataFrame:
    """Per key and event-time window (tumbling, or sliding by ``slide``), the
    count of accepted rows of a stream of readings with epoch-millisecond
    times.  The watermark trails by the disorder plus the lateness (plus 1 ms,
    so a row exactly on the watermark is kept)."""
    timed = readings.withColumn("rt", F.timestamp_millis(event_ms))
    delay = f"{disorder_ms + lateness_ms + 1} milliseconds"
    window = F.window("rt", size, slide) if slide else F.window("rt", size)
    return (timed.withWatermark("rt", delay).groupBy(*keys, window.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


class WindowCounts(StatefulProcessor):
    """Per key: the counts of the windows whose allowance has not passed (times in ms)."""

    def __init__(self, size: int, lateness: int):
        self.size, self.lateness = size, lateness

    def init(self, handle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "window_end bigint", "cnt bigint")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        clock, added = timerValues.getCurrentWatermarkInMs(), {}
        for row in rows:
            end = row["ts"] - row["ts"] % self.size + self.size
            added[end] = added.get(end, 0) + 1
        for end, n in added.items():
            if end + self.lateness <= clock:
                continue
            if self.counts.containsKey((end,)):
                n += self.counts.getValue((end,))[0]
            self.counts.updateValue((end,), (n,))
            self.handle.registerTimer(end if end > clock else end + self.lateness)
            if end <= clock:
                yield self._count(key, end)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        time = expiredTimerInfo.getExpiryTimeInMs()
        if self.counts.containsKey((time - self.lateness,)):
            self.counts.removeKey((time - self.lateness,))
        if self.counts.containsKey((time,)):
            self.handle.registerTimer(time + self.lateness)
            yield self._count(key, time)

    def _count(self, key, end: int) -> Row:
        return Row("id", "window_end", "cnt")(key[0], end, self.counts.getValue((end,))[0])


def start_late_window_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True,
                             size_ms: int = 5000, disorder_ms: int = 2000, lateness_ms: int = 10_000) -> StreamingQuery:
    """Watch ``landing`` for text files of ``id,ts,vc`` lines and keep the counts of the
    windows that have ended in ``sink``."""
    valid, _ = parse_sensor_lines(read_landed_lines(spark, landing, stream=True))
    timed = with_clock(valid.select("id", "ts"), F.timestamp_millis("ts"), f"{disorder_ms} milliseconds")
    counts = timed.groupBy("id").transformWithState(WindowCounts(size_ms, lateness_ms),
                                                    "id string, window_end bigint, cnt bigint", "Update", "EventTime")
    spans = counts.select("id", F.timestamp_millis(F.col("window_end") - size_ms).alias("window_start"),
                          F.timestamp_millis("window_end").alias("window_end"), "cnt")
    with keyed_state_store(spark):
        return start_upserts(spans, ["id", "window_start"], sink, checkpoint, available_now)


def current_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(spark, sink, ["id", "window_start"], ["window_end", "cnt"],
                         "id string, window_start timestamp, window_end timestamp, cnt bigint")

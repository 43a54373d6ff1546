"""The rising-level alert on the wall clock, by processing-time timers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.streaming import StatefulProcessor


class RisingAlertProcessingTime(StatefulProcessor):
    """Per sensor, the rising-level alert on the wall clock: a strict rise
    sets a processing-time timer ``delay`` ms ahead when none is pending, a
    reading that does not rise deletes it, and the timer firing raises the
    alert.  Rows of a micro-batch are taken in arrival order."""

    def __init__(self, delay_ms: int = 5000):
        self.delay = delay_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.machine = handle.getValueState("machine", "prev int, deadline bigint, setter bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        levels = sorted((row["seq"], row["vc"]) for row in rows if row["vc"] is not None)
        if self.machine.exists():
            prev, deadline, setter = self.machine.get()
        else:
            prev = deadline = setter = None
        now = timerValues.getCurrentProcessingTimeInMs()
        for seq, vc in levels:
            if prev is None or vc > prev:
                if deadline is None:
                    deadline, setter = now + self.delay, seq
                    self.handle.registerTimer(deadline)
            elif deadline is not None:
                self.handle.deleteTimer(deadline)
                deadline = setter = None
            prev = vc
        self.machine.update((prev, deadline, setter))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        prev, deadline, setter = self.machine.get()
        if deadline is not None and deadline == expiredTimerInfo.getExpiryTimeInMs():
            self.machine.update((prev, None, None))
            yield Row("id", "deadline", "set_seq")(key[0], deadline, setter)

    def close(self) -> None:
        pass


def rising_alert_wall_clock(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Rising-level alerts on a live stream using processing-time timers (the
    alert time is the wall-clock deadline)."""
    alerts = readings.select("seq", "id", "vc").groupBy("id").transformWithState(
        RisingAlertProcessingTime(delay_ms), "id string, deadline bigint, set_seq bigint", "Append", "ProcessingTime")
    return alerts.select("id", F.timestamp_millis("deadline").alias("alert_time"), "set_seq")

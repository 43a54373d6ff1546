"""Results of ordered patterns on a stream, corrected when rows arrive late.

Keys are dealt into groups, which share one timer and the calls to the state.  The state
keeps each key's rows, cut into time slots.  A row that arrives, however late,
can only change results near its place: a *settled* row is one after which the pattern's
state follows from that row alone.  So the stretch from the last settled row before the new
rows to the first one after them is replayed twice, without the new rows and with them.
What only the first replay reports is withdrawn, and what only the second reports is added.

A result has a time at which it holds.  Until the event-time clock (the watermark) gets
there, it is written as open; the group's timer then writes it as reported.  The sink holds the
newest state of every result, so a replayed batch changes nothing.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from sluice.session import keyed_state_store
from sluice.streaming.sinks import latest_by_key, start_upserts

Rows = list[list]
#: Groups of keys.  More of them make each smaller, fewer save calls to the state.
GROUPS = 1024
_GROUP = "_group"


@dataclass(frozen=True)
class Pattern:
    """What a stream looks for in the ordered rows of a key."""

    #: Column whose values have a history each; one of ``columns``.
    key: str
    #: Columns of a row: the time first, then what else orders the rows, then the rest.
    columns: tuple[str, ...]
    #: How many of the columns order the rows.
    order: int
    #: Columns of a result, as DDL; the first ``keys`` of them identify it.
    result: str
    keys: int
    #: Whether the state after the second of two neighbouring rows follows from that row.
    settled: Callable[[list, list], bool]
    #: ``replay(rows, begins, ends)`` gives the results of a stretch, each with the time (ms)
    #: from which it holds.  The first row is settled unless the key's history ``begins``
    #: there, and no row comes after the last one if it ``ends``.
    replay: Callable[[Rows, bool, bool], Iterator[tuple[int, tuple]]]
    #: Time that the rows of one entry of the state span.
    slot: int

    @property
    def names(self) -> list[str]:
        return [part.split()[0] for part in self.result.split(", ")]


class Corrections(StatefulProcessor):
    """For a group of keys: each one's rows by time slot, and the results that wait for their time."""

    def __init__(self, pattern: Pattern):
        self.pattern = pattern

    def init(self, handle) -> None:
        self.handle = handle
        self.newest = handle.getMapState("newest", "key string", "slots array<bigint>, rows string")
        self.older = handle.getMapState("older", "key string, slot bigint", "rows string")
        self.waiting = handle.getValueState("waiting", "timer bigint, results string")

    def close(self) -> None:
        pass

    def _place(self, row: list) -> list:
        return row[:self.pattern.order]

    def _settled_at(self, rows: Rows, places: Iterator[int]) -> int | None:
        return next((i for i in places if self.pattern.settled(rows[i - 1], rows[i])), None)

    def _stretch(self, key: str, fresh: Rows, seen: bool) -> tuple[Rows, Rows, Rows, bool, bool]:
        """The stored rows before, between and after the ``fresh`` ones that a replay needs,
        and whether they reach the begin and the end of the key's history.  Stores ``fresh``.
        The newest slot's rows lie beside the list of slots, so most keys take one entry."""
        known, newest = [], []
        if seen and self.newest.containsKey((key,)):
            slots, held = self.newest.getValue((key,))
            known, newest = list(slots), json.loads(held)

        def load(slot: int) -> Rows:
            return newest if slot == known[-1] else json.loads(self.older.getValue((key, slot))[0])

        width, first, last = self.pattern.slot, self._place(fresh[0]), self._place(fresh[-1])
        low, high = bisect_left(known, first[0] // width), bisect_right(known, last[0] // width)
        loaded = {slot: load(slot) for slot in known[low:high]}
        near = [row for slot in known[low:high] for row in loaded[slot]]
        before = [r for r in near if self._place(r) < first]
        after = [r for r in near if self._place(r) > last]
        between = near[len(before):len(near) - len(after)]

        at = self._settled_at(before, range(len(before) - 1, 0, -1))
        while at is None and low:
            low -= 1
            earlier = load(known[low])
            before = earlier + before
            at = self._settled_at(before, range(min(len(earlier), len(before) - 1), 0, -1))
        begins, before = at is None, before[at or 0:]
        at = self._settled_at(after, range(1, len(after)))
        while at is None and high < len(known):
            checked, after = len(after), after + load(known[high])
            high += 1
            at = self._settled_at(after, range(max(1, checked), len(after)))
        ends, after = at is None, after if at is None else after[:at + 1]

        changed = {}
        for row in fresh:
            changed.setdefault(row[0] // width, []).append(row)
        changed = {slot: sorted(loaded.get(slot, []) + rows, key=self._place) for slot, rows in changed.items()}
        slots = sorted(changed.keys() | set(known))
        if known and known[-1] != slots[-1]:
            changed.setdefault(known[-1], newest)
        if slots != known or slots[-1] in changed:
            self.newest.updateValue((key,), (slots, json.dumps(changed.pop(slots[-1], newest))))
        for slot, rows in changed.items():
            self.older.updateValue((key, slot), (json.dumps(rows),))
        return before, between, after, begins, ends

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        pattern, clock = self.pattern, timerValues.getCurrentWatermarkInMs()
        arrived: dict[object, Rows] = {}
        for row in rows:
            arrived.setdefault(row[pattern.key], []).append([row[c] for c in pattern.columns])
        seen = self.waiting.exists()
        timer, waiting = self._waiting() if seen else (None, {})
        for name, fresh in arrived.items():
            yield from self._correct(json.dumps(name), sorted(fresh, key=self._place), seen, clock, waiting)
        self._wait(timer, waiting)

    def _correct(self, key: str, fresh: Rows, seen: bool, clock: int, waiting: dict[tuple, tuple]) -> Iterator[Row]:
        """What the ``fresh`` rows of a key change.  Results whose time has not come go to
        ``waiting``.  A group that was not ``seen`` before has no rows yet."""
        pattern = self.pattern
        before, between, after, begins, ends = self._stretch(key, fresh, seen)
        merged = sorted(between + fresh, key=self._place)
        old, new = ({result[:pattern.keys]: (due, result) for due, result in pattern.replay(part, begins, ends)} if part else {}
                    for part in (before + between + after, before + merged + after))
        for result in old.keys() | new.keys():
            if old.get(result) == new.get(result):
                continue
            waiting.pop(result, None)  # its timer may be due, but has not run yet
            if result not in new:
                yield self._row(result + (None,) * (len(pattern.names) - pattern.keys), False, True)
                continue
            due, values = new[result]
            if due > clock:
                waiting[result] = due, values
            yield self._row(values, due <= clock, False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        clock, (timer, waiting) = timerValues.getCurrentWatermarkInMs(), self._waiting()
        for result, (due, values) in list(waiting.items()):
            if due <= clock:
                del waiting[result]
                yield self._row(values, True, False)
        self._wait(None if timer == expiredTimerInfo.getExpiryTimeInMs() else timer, waiting)

    def _waiting(self) -> tuple[int | None, dict[tuple, tuple]]:
        """The time of the group's next timer, and the waiting results with their times."""
        timer, held = self.waiting.get()
        return timer, {tuple(values[:self.pattern.keys]): (due, values) for due, values in json.loads(held)}

    def _wait(self, timer: int | None, waiting: dict[tuple, tuple]) -> None:
        """Store what waits.  The timer is never later than the first result's time."""
        first = min((due for due, _ in waiting.values()), default=None)
        if first is not None and (timer is None or first < timer):
            timer = first
            self.handle.registerTimer(timer)
        self.waiting.update((timer, json.dumps(list(waiting.values()))))

    def _row(self, values, reported: bool, withdrawn: bool) -> Row:
        return Row(*self.pattern.names, "reported", "withdrawn")(*values, reported, withdrawn)


def with_clock(rows: DataFrame, time: Column, disorder: str) -> DataFrame:
    """``rows`` of a stream, whose watermark follows ``time`` at a distance of ``disorder``.
    The watermark moves timers on; since no column carries it, no row is dropped as late."""
    return rows.withColumn("_clock", time).withWatermark("_clock", disorder).drop("_clock")


def start_corrected(rows: DataFrame, pattern: Pattern, sink: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Keep the results of ``pattern`` over a stream of ``rows`` (see :func:`with_clock`) in
    ``sink``.  ``available_now`` takes what has landed and stops."""
    schema = _parse_datatype_string(f"{pattern.result}, reported boolean, withdrawn boolean")
    group = F.pmod(F.xxhash64(pattern.key), F.lit(GROUPS)).alias(_GROUP)
    found = rows.select(group, *pattern.columns).groupBy(_GROUP).transformWithState(
        Corrections(pattern), schema, "Update", "EventTime")
    with keyed_state_store(rows.sparkSession):
        return start_upserts(found, pattern.names[:pattern.keys], sink, checkpoint, available_now)


def results(spark: SparkSession, pattern: Pattern, sink: str, ended: bool = False) -> DataFrame:
    """The results reported so far.  If the input has ``ended``, those that were waiting
    for their time hold as well."""
    names = pattern.names
    rows = latest_by_key(spark, sink, names[:pattern.keys], names[pattern.keys:] + ["reported", "withdrawn"],
                         f"{pattern.result}, reported boolean, withdrawn boolean")
    rows = rows.where(~F.col("withdrawn") & (F.lit(ended) | F.col("reported")))
    return rows.select(names)

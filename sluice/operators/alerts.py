"""Alerts: side outputs, level jumps, rising-level timers and event-time timers.

The rising-level alert is a per-key timer: a strict rise sets a deadline
``delay`` after it when none is pending, a reading that does not rise cancels
it, and a deadline fires once a later reading arrives strictly after it (or the
input ends).  Between cancellations a key's readings form runs of rises, which
are numbered by a bucketed scan.

A run's first rise always sets a deadline, and so does a rise that comes more than
``delay`` after the reading before it, so runs are split there.  In a run that
outlasts its first deadline, the next one is set by the first reading after it, and so
on: a chain that only a walk from its start seems to reveal.  Instead every reading of
such a run points to the reading that would follow it in the chain.  Each pass walks a
few pointers on from all readings reached so far, then makes the pointers reach that
much further, so a rise of a million readings takes seven passes over all tasks and no
task walks it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.operators.scan import flagged_runs
from sluice.session import cut_lineage

#: What tells runs of rises apart.
_RUN = ["_key", "_group"]
#: How much further the pointers reach after each pass.
_REACH = 8


def side_output_flag(df: DataFrame, condition: Column, name: str = "alert") -> DataFrame:
    """Every row, with ``name`` true where ``condition`` holds (null is false)."""
    return df.withColumn(name, F.coalesce(condition, F.lit(False)))


def split_outputs(flagged: DataFrame, name: str = "alert") -> tuple[DataFrame, DataFrame]:
    """The main output (every row) and the alert output (flagged rows)."""
    return flagged, flagged.where(F.col(name))


def event_timers(df: DataFrame, key: str, time: str, delay: int) -> DataFrame:
    """Timers at ``time + delay`` per key; equal timers merge.  Columns: key,
    ``timer_ts``, ``setters``."""
    return (df.groupBy(key, (F.col(time) + F.lit(delay)).alias("timer_ts"))
              .agg(F.count(F.lit(1)).alias("setters")))


def rising_alerts(df: DataFrame, key: str, order: list[str], time: Column, arrival: str,
                  value: str, delay: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Alerts of the rising-level timer, one row per firing: ``_key``,
    ``_deadline`` (in the unit of ``time``) and ``set_seq``.

    Rows with null ``value`` are ignored; rows are taken per key in ``order``,
    along which ``time`` never falls.  A row exactly at the deadline is handled
    before the timer fires.
    """
    rows = cut_lineage(_rising_groups(df, key, order, time, arrival, value, rows_per_bucket, delay), "rises")
    runs = _rising_runs(rows, order)
    lasting = F.col("_last") > F.col("_t") + delay
    steps = runs.where(lasting).agg(F.max(F.least(
        F.col("_rises") - 1, F.floor((F.col("_last") - F.col("_t")) / delay)))).first()[0]
    setters = runs
    if steps:
        setters = runs.where(~lasting).unionByName(
            _setters(rows, runs.where(lasting), order, delay, steps))
    return _fired(setters, delay, lasting | F.col("_ended").isNull())


def rising_alerts_once(df: DataFrame, key: str, order: list[str], time: Column, arrival: str,
                       value: str, delay: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Like :func:`rising_alerts`, but a run of rises alerts at most once.

    Only a run's first rise sets a deadline, so a run is summed up by that row and
    by the time of the reading that ends it; long runs are combined before the shuffle.
    """
    runs = _rising_runs(_rising_groups(df, key, order, time, arrival, value, rows_per_bucket), order)
    return _fired(runs, delay, F.col("_ended").isNull())


def _fired(setters: DataFrame, delay: int, outlasted: Column) -> DataFrame:
    deadline = F.col("_t") + delay
    return setters.where(outlasted | (deadline < F.col("_ended"))).select(
        "_key", deadline.alias("_deadline"), F.col("_seq").alias("set_seq"))


def _rising_runs(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per run of rises: time and number of its first rise, time of its last,
    how many it has, and the time of the reading that ended it (null if none did)."""
    rise = F.col("_rise")
    runs = rows.groupBy(*_RUN).agg(
        F.min(F.when(rise, F.struct(*order, "_t", "_seq"))).alias("_first"),
        F.max(F.when(rise, F.col("_t"))).alias("_last"), F.count_if(rise).alias("_rises"),
        F.min(F.when(~rise, F.col("_t"))).alias("_ended"))
    return runs.where("_first is not null").select(*_RUN, "_first._t", "_first._seq", "_last", "_rises", "_ended")


def _setters(rows: DataFrame, runs: DataFrame, order: list[str], delay: int, steps: int) -> DataFrame:
    """The readings of ``runs`` that set a deadline, with the columns of ``runs``;
    none has more than ``steps`` after its first."""
    rises = rows.where("_rise").join(runs.select(*_RUN), _RUN).groupBy(*_RUN, "_t").agg(
        F.min(F.struct(*order, "_seq"))["_seq"].alias("_seq"))
    # Readings of a run are at most ``delay`` apart, so the first one after a deadline is
    # in the deadline's slot of that length or in the slot after it.  Backwards in time, it
    # is the reading seen last; deadlines come before readings of the same time, which do
    # not pass them.
    slot = F.floor(F.col("_t") / delay)
    event = lambda at, reading, place: F.struct(at.alias("at"), F.lit(reading).alias("reading"), place.alias("slot"))
    events = rises.select("*", F.inline(F.array(
        event(F.col("_t"), True, slot), event(F.col("_t"), True, slot - 1), event(F.col("_t") + delay, False, slot + 1))))
    backwards = Window.partitionBy(*_RUN, "slot").orderBy(F.desc("at"), "reading").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pointers = events.withColumn("_next", F.last(F.when(F.col("reading"), F.struct("_t", "_seq")), ignorenulls=True).over(
        backwards)).where("not reading and _next is not null").select(*_RUN, "_t", "_next")

    found = runs
    while True:
        found = _walk(found, pointers, min(steps, _REACH - 1))
        steps //= _REACH
        if not steps:
            return found
        found = cut_lineage(found, "setters")
        further = pointers = cut_lineage(pointers, "pointers")
        for _ in range(_REACH - 1):
            onward = pointers.select(*_RUN, F.col("_t").alias("_via"), F.col("_next").alias("_onward"))
            further = further.withColumn("_via", F.col("_next._t")).join(onward, [*_RUN, "_via"]).select(
                *_RUN, "_t", F.col("_onward").alias("_next"))
        pointers = further


def _walk(found: DataFrame, pointers: DataFrame, hops: int) -> DataFrame:
    """``found`` and the readings up to ``hops`` pointers on from them."""
    walked = found.withColumn("_path", F.array(F.struct("_t", "_seq")))
    for _ in range(hops):
        walked = walked.join(pointers, [*_RUN, "_t"], "left").withColumn("_t", F.col("_next._t")).withColumn(
            "_path", F.when(F.col("_next").isNull(), F.col("_path")).otherwise(F.array_append("_path", F.col("_next")))).drop("_next")
    return walked.withColumn("_on", F.explode("_path")).select(*_RUN, "_on._t", "_on._seq", "_last", "_rises", "_ended")


def _rising_groups(df: DataFrame, key: str, order: list[str], time: Column, arrival: str, value: str,
                   rows_per_bucket: int | None, gap: int | None = None) -> DataFrame:
    """Readings in groups of one run of rises and the reading that ended it; with
    ``gap``, a rise that much later than the reading before it starts a run too."""
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("_key"), *[F.col(o) for o in order if o != arrival],
        F.col(arrival), F.col(value).alias("_level"), time.cast("long").alias("_t"))
    starts = lambda prev, cur: F.when(
        (cur["level"] <= prev["level"]) | (cur["t"] - prev["t"] > F.lit(gap)), 1).otherwise(0)
    numbered = flagged_runs(rows, ["_key"], order, F.struct(F.col("_level").alias("level"), F.col("_t").alias("t")),
                            starts, "_run", rows_per_bucket, previous="_before")
    # A reading that does not rise starts run g + 1 and ends run g: it joins
    # group g as that group's last row, so each group is self-contained.
    rise = F.coalesce(F.col("_level") > F.col("_before.level"), F.lit(True))
    return numbered.select(
        "_key", F.when(rise, F.col("_run")).otherwise(F.col("_run") - 1).alias("_group"), "_t",
        F.col(arrival).alias("_seq"), rise.alias("_rise"), *order)

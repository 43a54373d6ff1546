"""Per-key running state on a stream of readings (``transformWithState``).

Streaming DataFrames reject ordered window functions, so the running sum,
average, previous level (jump alert) and retract/add changelog are kept in a
per-sensor value state: the running sum, the row count and the last level.
Each micro-batch's rows of a key are sorted by arrival number and folded into
the state, and one output row per reading is emitted (append mode).  Arrival
numbers must rise from one micro-batch to the next, as they do when landed
files are read in arrival order.  State lives in the checkpoint, so the
stream resumes where it stopped.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

STATE_SCHEMA = StructType([StructField("run_sum", LongType()), StructField("run_rows", LongType()),
                           StructField("last_vc", IntegerType())])
OUTPUT_SCHEMA = ("seq bigint, id string, ts bigint, vc int, prev_vc int, run_sum bigint, run_rows bigint")


class RunningLevel(StatefulProcessor):
    """Folds each sensor's readings, in arrival order, into running totals."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["vc"].notna()].sort_values("seq", kind="stable")
        if pdf.empty:
            return
        if self.totals.exists():
            run_sum, run_rows, last_vc = self.totals.get()
        else:
            run_sum, run_rows, last_vc = 0, 0, None
        vc = pdf["vc"].astype("int64").to_numpy()
        sums = run_sum + np.cumsum(vc)
        counts = run_rows + np.arange(1, len(vc) + 1)
        prev = np.concatenate([[np.nan if last_vc is None else last_vc], vc[:-1]])
        self.totals.update((int(sums[-1]), int(counts[-1]), int(vc[-1])))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0], "ts": pdf["ts"].to_numpy(),
                            "vc": vc.astype("int32"), "prev_vc": pd.array(prev, dtype="Int32"),
                            "run_sum": sums, "run_rows": counts})

    def close(self) -> None:
        pass


def running_levels(readings: DataFrame) -> DataFrame:
    """Every reading with its sensor's previous level and running totals, as
    a stream (append mode) or a batch."""
    return (readings.select("seq", "id", "ts", "vc").groupBy("id")
            .transformWithStateInPandas(RunningLevel(), OUTPUT_SCHEMA, "Append", "None"))


def jump_alerts(levels: DataFrame, threshold: int = 10) -> DataFrame:
    """Level-jump flags from :func:`running_levels` output."""
    return levels.withColumn(
        "alert", F.coalesce(F.abs(F.col("vc").cast("long") - F.col("prev_vc")) > threshold, F.lit(False)))


def changelog(levels: DataFrame) -> DataFrame:
    """Retract/add changes of the running sum from :func:`running_levels`."""
    s, v = F.col("run_sum"), F.col("vc").cast("long")
    add = F.struct(F.lit(True).alias("is_add"), s.alias("vc_sum"))
    retract = F.struct(F.lit(False).alias("is_add"), (s - v).alias("vc_sum"))
    changes = (F.when(F.col("run_rows") == 1, F.array(add)).when(v != 0, F.array(retract, add))
               .otherwise(F.array().cast("array<struct<is_add:boolean,vc_sum:bigint>>")))
    return levels.select("id", "seq", F.inline(changes))


FIRST_SEEN_SCHEMA = StructType([StructField("first_seq", LongType()), StructField("first_ts", LongType())])


class FirstSeen(StatefulProcessor):
    """Per (sensor, level): the first reading seen, kept in value state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", FIRST_SEEN_SCHEMA)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        if self.first.exists():
            first_seq, first_ts = self.first.get()
        else:
            first_seq, first_ts = int(pdf["seq"].iloc[0]), int(pdf["ts"].iloc[0])
            self.first.update((first_seq, first_ts))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": pdf["id"].to_numpy(),
                            "vc": pd.array(pdf["vc"], dtype="Int32"),
                            "first_seq": first_seq, "first_ts": first_ts})

    def close(self) -> None:
        pass


def first_seen_stream(readings: DataFrame) -> DataFrame:
    """Every reading with the first reading of its (sensor, level) pair; a
    null level is one key value.  The pair is grouped as one text key (the
    level's digits or 'null' after the id)."""
    pair = F.concat_ws("\u0000", F.col("id"), F.coalesce(F.col("vc").cast("string"), F.lit("null")))
    return (readings.select("seq", "id", "ts", "vc", pair.alias("_pair")).groupBy("_pair")
            .transformWithStateInPandas(FirstSeen(), "seq bigint, id string, vc int, first_seq bigint, "
                                        "first_ts bigint", "Append", "None"))


TOP_K_SCHEMA = StructType([StructField("top", ArrayType(IntegerType()))])


class RunningTopK(StatefulProcessor):
    """Per sensor: the ``k`` largest levels so far."""

    def __init__(self, k: int = 3):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState("best", TOP_K_SCHEMA)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf[pdf["vc"].notna()].sort_values("seq", kind="stable")
        if pdf.empty:
            return
        best = list(self.best.get()[0]) if self.best.exists() else []
        out = []
        for v in pdf["vc"].astype("int64"):
            best = sorted(best + [int(v)], reverse=True)[: self.k]
            out.append(list(best))
        self.best.update((best,))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "id": key[0], "topk": out})

    def close(self) -> None:
        pass


def running_top_k_stream(readings: DataFrame, k: int = 3) -> DataFrame:
    """After each reading, its sensor's ``k`` highest levels so far."""
    return (readings.select("seq", "id", "vc").groupBy("id")
            .transformWithStateInPandas(RunningTopK(k), "seq bigint, id string, topk array<int>",
                                        "Append", "None"))


COUNT_WINDOW_SCHEMA = StructType([StructField("rows", LongType()),
                                  StructField("recent_seq", ArrayType(LongType())),
                                  StructField("recent_vc", ArrayType(LongType()))])


class SlidingCountWindow(StatefulProcessor):
    """Per sensor: every ``slide``-th reading fires a sum over the last up to
    ``size`` readings; the state keeps the row count and the last ``size``
    levels."""

    def __init__(self, size: int = 5, slide: int = 2):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("recent", COUNT_WINDOW_SCHEMA)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        if self.state.exists():
            n, seqs, vcs = self.state.get()
            seqs, vcs = list(seqs), list(vcs)
        else:
            n, seqs, vcs = 0, [], []
        fired = []
        for seq, vc in zip(pdf["seq"], pdf["vc"]):
            n += 1
            seqs = (seqs + [int(seq)])[-self.size:]
            vcs = (vcs + [None if pd.isna(vc) else int(vc)])[-self.size:]
            if n % self.slide == 0:
                present = [v for v in vcs if v is not None]
                fired.append((int(seq), len(vcs), sum(present) if present else None))
        self.state.update((n, seqs, vcs))
        if fired:
            out = pd.DataFrame(fired, columns=["seq", "rows", "vc_sum"])
            out.insert(0, "id", key[0])
            out["vc_sum"] = pd.array(out["vc_sum"], dtype="Int64")
            yield out

    def close(self) -> None:
        pass


def count_window_sliding_stream(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, at every ``slide``-th reading, the level sum over the last
    up to ``size`` readings."""
    return (readings.select("seq", "id", "vc").groupBy("id")
            .transformWithStateInPandas(SlidingCountWindow(size, slide),
                                        "id string, seq bigint, rows bigint, vc_sum bigint", "Append", "None"))


class AccumulatorState(StatefulProcessor):
    """Runs a mergeable accumulator (see :mod:`sluice.functions.udfs`) per key
    on a stream: the accumulator's state lives in value state, and every
    micro-batch emits the key's updated rows with the batch's highest
    arrival number, so readers keep the newest rows per key."""

    def __init__(self, accumulator, value: str, arrival: str = "seq"):
        self.acc, self.value, self.arrival = accumulator, value, arrival

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("acc", self.acc.state_schema)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        current = self.acc.from_state(tuple(self.state.get())) if self.state.exists() else self.acc.create()
        current = self.acc.add(current, pdf[self.value])
        self.state.update(self.acc.to_state(current))
        version = int(pdf[self.arrival].max())
        out = [(*row, version) for row in self.acc.emit(tuple(key), current)]
        if out:
            yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def aggregate_stream(readings: DataFrame, key: str, value: str, accumulator, output_schema: str,
                     arrival: str = "seq") -> DataFrame:
    """Per-key results of an accumulator over a stream, one row set per key
    and micro-batch; ``output_schema`` names the key first and ends with the
    ``version`` column (the highest arrival number folded in)."""
    return (readings.select(key, value, arrival).groupBy(key)
            .transformWithStateInPandas(AccumulatorState(accumulator, value, arrival),
                                        output_schema, "Append", "None"))


TUMBLING_COUNT_SCHEMA = StructType([StructField("rows", LongType()), StructField("first_seq", LongType()),
                                    StructField("vc_sum", LongType()), StructField("present", LongType())])


class TumblingCountWindow(StatefulProcessor):
    """Per sensor: consecutive groups of ``size`` readings; a group fires when
    its last reading arrives, and an unfinished group waits in value state."""

    def __init__(self, size: int = 5):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.group = handle.getValueState("group", TUMBLING_COUNT_SCHEMA)
        self.fired = handle.getValueState("fired", StructType([StructField("windows", LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        rows_in, first_seq, vc_sum, present = self.group.get() if self.group.exists() else (0, None, 0, 0)
        windows = self.fired.get()[0] if self.fired.exists() else 0
        out = []
        for seq, vc in zip(pdf["seq"], pdf["vc"]):
            if rows_in == 0:
                first_seq = int(seq)
            rows_in += 1
            if not pd.isna(vc):
                vc_sum, present = vc_sum + int(vc), present + 1
            if rows_in == self.size:
                windows += 1
                out.append((key[0], windows, first_seq, int(seq), vc_sum if present else None))
                rows_in, first_seq, vc_sum, present = 0, None, 0, 0
        self.group.update((rows_in, first_seq, vc_sum, present))
        self.fired.update((windows,))
        if out:
            frame = pd.DataFrame(out, columns=["id", "window_no", "first_seq", "last_seq", "vc_sum"])
            frame["vc_sum"] = pd.array(frame["vc_sum"], dtype="Int64")
            yield frame

    def close(self) -> None:
        pass


def count_window_tumbling_stream(readings: DataFrame, size: int = 5) -> DataFrame:
    """Per sensor, the level sum over each full group of ``size`` readings."""
    return (readings.select("seq", "id", "vc").groupBy("id")
            .transformWithStateInPandas(TumblingCountWindow(size),
                                        "id string, window_no bigint, first_seq bigint, last_seq bigint, "
                                        "vc_sum bigint", "Append", "None"))

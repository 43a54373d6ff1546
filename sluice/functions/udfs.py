"""User-defined functions: scalar, table, aggregate and table-aggregate.

* Scalar functions are Arrow-batched pandas UDFs, registered by name for SQL.
* Table functions are Python UDTFs, registered by name and used with
  ``LATERAL`` in SQL.
* Aggregate and table-aggregate functions are accumulators with ``create``,
  ``add`` (a pandas Series at a time), ``merge`` and ``finish`` (or ``emit``,
  which also sees the key, as a window process function sees its window).
  :func:`aggregate` runs them in two phases: every task folds its rows into
  one accumulator per key, and only those partial accumulators are shuffled
  and merged, so a hot key sends one small state per task instead of all of
  its rows.
"""

from __future__ import annotations

from typing import Any, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.functions import pandas_udf, udtf


@pandas_udf(T.IntegerType())
def code_point_length_udf(text: pd.Series) -> pd.Series:
    """Number of code points of each string (null stays null)."""
    return text.str.len().astype("Int32")


@udtf(returnType=T.StructType([T.StructField("pos", T.IntegerType()),
                                 T.StructField("word", T.StringType()),
                                 T.StructField("word_len", T.IntegerType())]),
      useArrow=True)
class SplitUnderscore:
    """Table function: the parts of a text split on '_' (trailing empty parts
    dropped), one row per part with its position and length."""

    def eval(self, text: str):
        if text is None:
            return
        parts = text.split("_")
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if parts == [""] and text != "":
            parts = []
        for pos, word in enumerate(parts):
            yield pos, word, len(word)


class Accumulator:
    """An aggregate function: ``state_schema`` is the DDL of the partial
    state columns, ``finish`` returns the output rows for one key."""

    state_schema: str = ""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, values: pd.Series) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def to_state(self, acc: Any) -> tuple:
        raise NotImplementedError

    def from_state(self, state: tuple) -> Any:
        raise NotImplementedError

    def finish(self, acc: Any) -> list[tuple]:
        raise NotImplementedError

    def emit(self, key: tuple, acc: Any) -> list[tuple]:
        """Output rows for one key; by default ``finish``'s rows after the key."""
        return [(*key, *row) for row in self.finish(acc)]


class Average(Accumulator):
    """Average of non-null values as a double; null when there are none."""

    state_schema = "sum bigint, count bigint"

    def create(self):
        return [0, 0]

    def add(self, acc, values):
        v = values.dropna()
        return [acc[0] + int(v.sum()), acc[1] + len(v)]

    def merge(self, a, b):
        return [a[0] + b[0], a[1] + b[1]]

    def to_state(self, acc):
        return tuple(acc)

    def from_state(self, state):
        return [int(state[0]), int(state[1])]

    def finish(self, acc):
        return [(acc[0] / acc[1] if acc[1] else None,)]


class TopK(Accumulator):
    """The ``k`` largest non-null values, counted with repetition, emitted as
    ``(value, rank)`` rows (equal values take consecutive ranks)."""

    state_schema = "top array<bigint>"

    def __init__(self, k: int = 2):
        self.k = k

    def create(self):
        return []

    def add(self, acc, values):
        best = values.dropna().nlargest(self.k).astype("int64").tolist()
        return self.merge(acc, best)

    def merge(self, a, b):
        return sorted(list(a) + list(b), reverse=True)[: self.k]

    def to_state(self, acc):
        return (list(acc),)

    def from_state(self, state):
        return [int(x) for x in state[0]]

    def finish(self, acc):
        return [(value, rank) for rank, value in enumerate(acc, start=1)]


#: Keys whose partial states a task holds before it passes them on.
MAX_HELD_KEYS = 50_000

#: Aggregate functions registered by name.
AGGREGATES: dict[str, Accumulator] = {}


def register_aggregate(name: str, accumulator: Accumulator) -> None:
    """Make ``accumulator`` callable by name in :func:`aggregate`."""
    AGGREGATES[name] = accumulator


def _state_columns(acc: Accumulator) -> list[str]:
    return [part.strip().split(" ")[0] for part in acc.state_schema.split(",")]


def aggregate(df: DataFrame, key: str | list[str], value: str, function: str | Accumulator,
              output_schema: str) -> DataFrame:
    """Run an accumulator per ``key`` (one or more columns) over ``value`` in
    two phases and return its rows: by default ``finish``'s rows prefixed with
    the key values (``output_schema`` names the key columns first)."""
    acc = AGGREGATES[function] if isinstance(function, str) else function
    keys = [key] if isinstance(key, str) else list(key)
    states = _state_columns(acc)
    key_ddl = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    partial_schema = f"{key_ddl}, {acc.state_schema}"
    out_cols = [part.strip().split(" ")[0] for part in output_schema.split(",")]

    def as_tuple(k) -> tuple:
        return k if isinstance(k, tuple) else (k,)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for pdf in batches:
            grouper = keys if len(keys) > 1 else keys[0]
            for k, values in pdf.groupby(grouper, sort=False, dropna=False)[value]:
                k = as_tuple(k)
                held[k] = acc.add(held.get(k, acc.create()), values)
            if len(held) > MAX_HELD_KEYS:
                yield flushed(held)
        if held:
            yield flushed(held)

    def flushed(held: dict) -> pd.DataFrame:
        rows = [(*k, *acc.to_state(a)) for k, a in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=[*keys, *states])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, None  # rows come sorted, so one key is held at a time
        for pdf in batches:
            rows: list = []
            for row in zip(*[pdf[c] for c in keys], *[pdf[c] for c in states]):
                k, state = tuple(None if pd.isna(v) else v for v in row[:len(keys)]), acc.from_state(row[len(keys):])
                if k == key:
                    held = acc.merge(held, state)
                else:
                    rows += acc.emit(key, held) if key is not None else []
                    key, held = k, state
            if rows:
                yield pd.DataFrame(rows, columns=out_cols)
        if key is not None and (rows := list(acc.emit(key, held))):
            yield pd.DataFrame(rows, columns=out_cols)

    partials = df.select(*keys, value).mapInPandas(partial, partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(final, output_schema)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the scalar and table functions by name for SQL."""
    spark.udf.register("code_point_length", code_point_length_udf)
    spark.udtf.register("split_underscore", SplitUnderscore)


register_aggregate("average", Average())
register_aggregate("top2", TopK(2))

"""Ordered prefix computations that spread over many tasks.

A running total, a row number, the previous row's value or the largest value
seen so far is a scan in some order.  Written as one window per key (or, with
no key, one window over the table), every row of a hot key, or every row of
the table, lands in a single task.  Here the rows are cut into contiguous
ranges of the whole order ("buckets") that hold about equally many rows, also
when times lie far apart or many rows share one.  Each ``(key, bucket)`` is
scanned by its own task, and a per-bucket summary carries the prefix of all
earlier buckets in.  A hot key spreads over as many tasks as it has buckets,
and an unkeyed scan over as many tasks as there are buckets.

Key columns must be non-null; the carry is joined on plain equality so the
join reuses the scan's hash partitioning instead of shuffling the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

#: Target rows per bucket, and the most buckets a scan may use.  The per-key
#: carry table never exceeds ``MAX_BUCKETS`` rows per key, which bounds the
#: carry window, the unkeyed carry table that is broadcast, and the cuts that
#: the plan holds.  Beyond it buckets grow with the table; their sorts spill.
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 15
#: Rows drawn per bucket to place the cuts between buckets.
DRAWN_PER_BUCKET = 16
#: Session setting that overrides ``ROWS_PER_BUCKET`` (tests set it low so
#: every carry path runs on small inputs).
ROWS_PER_BUCKET_CONF = "sluice.scan.rowsPerBucket"
#: Bucket width for dense ordinals (see ``add_bucket``).
ORDINALS_PER_BUCKET = 1 << 16

BUCKET = "_scan_bucket"

_KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over the rows up to and
    including the current one (``inclusive``) or strictly before it."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _rows_per_bucket(df: DataFrame, rows_per_bucket: int | None) -> int:
    if rows_per_bucket:
        return rows_per_bucket
    conf = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(conf) if conf else ROWS_PER_BUCKET


def _columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _cuts(df: DataFrame, rows_per_bucket: int, max_buckets: int) -> list[str]:
    """Rows of ``df``, as JSON and in order, at which its buckets begin.

    The rows are drawn by a hash of their values, so a cut only decides how even
    the buckets are, never what a scan returns.
    """
    rows = df.count()
    buckets = min(max_buckets, -(-rows // rows_per_bucket))
    if buckets < 2:
        return []
    share = DRAWN_PER_BUCKET * buckets / rows
    place = F.xxhash64(*df.columns, F.lit("cut")) / 2.0**64 + 0.5
    drawn = df.where(place < share).distinct().orderBy(*df.columns).select(F.to_json(F.struct("*"))).collect()
    return [drawn[i][0] for i in sorted({len(drawn) * b // buckets for b in range(1, buckets)}) if i < len(drawn)]


def add_bucket(df: DataFrame, order: Sequence[Column | str], rows_per_bucket: int | None = None,
               max_buckets: int = MAX_BUCKETS, name: str = BUCKET) -> DataFrame:
    """Add column ``name``: contiguous ranges of the ascending ``order`` (nulls
    first) with about ``rows_per_bucket`` rows each, or more where the table has
    over ``max_buckets`` times as many.  Only rows that are equal in all order
    columns always share a bucket.
    """
    place = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_columns(order))])
    places = df.select(place.alias("_o")).select("_o.*")
    found = _cuts(places, _rows_per_bucket(df, rows_per_bucket), max_buckets)
    if not found:
        return df.withColumn(name, F.lit(0).cast("long"))
    cuts = F.from_json(F.lit(f"[{','.join(found)}]"), T.ArrayType(places.schema))
    # Binary search for the number of cuts up to the row's place.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(found).bit_length()))])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(cuts, at + step - 1) <= place, step).otherwise(0))
    return df.withColumn(name, bucket.cast("long"))


def add_ordinal_bucket(df: DataFrame, ordinal: str, width: int, name: str = BUCKET) -> DataFrame:
    """Add column ``name``: ranges of ``width`` consecutive values of a row or run
    number that counts from 1 per key, which needs no pass over the data."""
    return df.withColumn(name, F.coalesce((F.col(ordinal) / F.lit(width)).cast("long"), F.lit(-1)))


def _within(spec: Running, frame) -> Column:
    v = spec.value
    if spec.kind in ("sum",):
        return F.sum(v).over(frame)
    if spec.kind == "count":
        return F.count(v).over(frame)
    if spec.kind == "max":
        return F.max(v).over(frame)
    if spec.kind == "min":
        return F.min(v).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _summary(spec: Running, order: Sequence[Column]) -> Column:
    v = spec.value
    if spec.kind == "sum":
        return F.sum(v)
    if spec.kind == "count":
        return F.count(v)
    if spec.kind == "max":
        return F.max(v)
    if spec.kind == "min":
        return F.min(v)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))


def _carry(kind: str, col: Column, frame) -> Column:
    if kind in ("sum", "count"):
        return F.sum(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(kind: str, carry: Column, within: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + within
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "min":
        return F.least(carry, within)
    return F.coalesce(within, carry)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            specs: Sequence[Running],
            rows_per_bucket: int | None = None, bucket: str | None = None) -> DataFrame:
    """Add one column per ``Running`` spec, scanning each key's rows in ascending
    ``order``.  ``bucket`` names an existing bucket column to reuse instead of
    computing one.
    """
    order, keys, bucket_name = _columns(order), list(keys), bucket or BUCKET
    if bucket is None:
        df = add_bucket(df, order, rows_per_bucket)
    part = Window.partitionBy(*keys, bucket_name).orderBy(*order)
    frames = {True: part.rowsBetween(Window.unboundedPreceding, Window.currentRow),
              False: part.rowsBetween(Window.unboundedPreceding, -1)}
    inner_names = [f"_in_{i}" for i in range(len(specs))]
    scanned = df.select("*", *[_within(s, frames[s.inclusive]).alias(n)
                               for s, n in zip(specs, inner_names)])
    # Bucket totals straight from the input: a partial aggregation next to the
    # scan, so only one small row per (key, bucket) and task is shuffled.
    summ_names = [f"_sm_{i}" for i in range(len(specs))]
    summary = df.groupBy(*keys, bucket_name).agg(
        *[_summary(s, order).alias(n) for s, n in zip(specs, summ_names)])
    carry_frame = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(
        bucket_name).rowsBetween(Window.unboundedPreceding, -1)
    carry_names = [f"_cy_{i}" for i in range(len(specs))]
    carry = summary.select(*keys, bucket_name, *[
        _carry(s.kind, F.col(m), carry_frame).alias(c)
        for s, m, c in zip(specs, summ_names, carry_names)])
    if not keys:
        # At most MAX_BUCKETS rows: a proven bound, so the carry is broadcast.
        carry = F.broadcast(carry)
    joined = scanned.join(carry, on=[*keys, bucket_name], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns if c != BUCKET or bucket is not None],
        *[_combine(s.kind, F.col(c), F.col(i)).alias(s.name)
          for s, c, i in zip(specs, carry_names, inner_names)])
    return out


def row_index(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              name: str = "row_no",
              rows_per_bucket: int | None = None, bucket: str | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` within each key (or the table)."""
    return running(df, keys, order, [Running(name, "count", F.lit(1))],
                   rows_per_bucket, bucket)


def flagged_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 value: Column, flag, name: str,
                 rows_per_bucket: int | None = None, bucket: str | None = None,
                 previous: str | None = None) -> DataFrame:
    """Number runs per key in one scan: ``flag(previous, current)`` (0 or 1)
    compares each row's ``value`` with the key's previous row's (``previous``
    is null for a key's first row), and ``name`` is the running sum of the
    flags; ``<name>_flag`` holds each row's flag.  With ``previous``, that
    column holds the previous row's ``value`` (which must be non-null).

    Within a bucket the previous value is a ``lag``; a bucket's first row is
    compared with the last row of the key's previous bucket at the summary
    level, so runs that cross bucket boundaries need no second pass.
    """
    order, keys, bucket_name = _columns(order), list(keys), bucket or BUCKET
    if bucket is None:
        df = add_bucket(df, order, rows_per_bucket)
    part = Window.partitionBy(*keys, bucket_name).orderBy(*order)
    prev = F.lag(value).over(part)
    scanned = df.select("*", value.alias("_fv"), prev.alias("_fp"), F.row_number().over(part).alias("_pos"),
                        F.count(F.lit(1)).over(Window.partitionBy(*keys, bucket_name)).alias("_n"))
    inner_flag = F.when(F.col("_fp").isNull(), F.lit(0)).otherwise(flag(F.col("_fp"), F.col("_fv")))
    scanned = scanned.withColumn("_fi", inner_flag.cast("long")).withColumn(
        "_fs", F.sum("_fi").over(part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A bucket's first and last values, picked by position so that every
    # aggregation buffer is fixed-width (hash aggregation, no sort).
    first_row, last_row = F.col("_pos") == 1, F.col("_pos") == F.col("_n")
    value_type = scanned.schema["_fv"].dataType
    if isinstance(value_type, T.StructType):
        def pick(at):
            return F.struct(*[F.max(F.when(at, F.col("_fv")[f.name])).alias(f.name) for f in value_type.fields])
    else:
        def pick(at):
            return F.max(F.when(at, F.col("_fv")))
    summary = scanned.groupBy(*keys, bucket_name).agg(
        pick(first_row).alias("_first"), pick(last_row).alias("_last"),
        F.max(F.when(last_row, F.col("_fs"))).alias("_internal"))
    over_buckets = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket_name)
    boundary = flag(F.lag("_last").over(over_buckets), F.col("_first")).cast("long")
    carry = summary.select(*keys, bucket_name, boundary.alias("_boundary"), "_internal",
                           F.lag("_last").over(over_buckets).alias("_bucket_prev"))
    carry = carry.select(*keys, bucket_name, "_boundary", "_bucket_prev", F.coalesce(
        F.sum(F.col("_internal") + F.col("_boundary")).over(
            over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    if not keys:
        carry = F.broadcast(carry)
    joined = scanned.join(carry, on=[*keys, bucket_name], how="inner")
    extra = ([F.coalesce(F.col("_fp"), F.col("_bucket_prev")).alias(previous)] if previous else [])
    return joined.select(
        *[F.col(c) for c in df.columns if c != BUCKET or bucket is not None],
        F.when(F.col("_fp").isNull(), F.col("_boundary")).otherwise(F.col("_fi")).alias(f"{name}_flag"),
        (F.col("_carry") + F.col("_boundary") + F.col("_fs")).alias(name), *extra)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str,
             rows_per_bucket: int | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``name``: ``value`` (never null) of the key's next row in ``order``, or
    of the table's without keys; null for the last row.

    A bucket's last row takes the first row of the key's next bucket, so no row is
    numbered, copied or joined with the table itself.
    """
    order, keys, bucket_name = _columns(order), list(keys), bucket or BUCKET
    if bucket is None:
        df = add_bucket(df, order, rows_per_bucket)
    part = Window.partitionBy(*keys, bucket_name).orderBy(*order)
    firsts = df.select(*keys, bucket_name, value.alias("_first"), F.row_number().over(part).alias("_pos")).where("_pos = 1")
    following = firsts.select(*keys, bucket_name, F.lead("_first").over(
        Window.partitionBy(*keys).orderBy(bucket_name)).alias("_following"))
    if not keys:
        following = F.broadcast(following)
    within = df.select("*", F.lead(value).over(part).alias("_within"))
    return within.join(following, [*keys, bucket_name]).select(
        *[F.col(c) for c in df.columns if c != BUCKET or bucket is not None], F.coalesce("_within", "_following").alias(name))

"""Removal of byte strings that an earlier document has.

A suffix array puts equal beginnings of suffixes next to each other.  It is built here
by refining buckets, on Spark's shuffle instead of one machine's memory:

* The name of a suffix's bucket at some depth is a hash.  At a greater depth the name
  follows from two names of the level before: the suffix's own, and that of the suffix a
  few bytes further on.  Names of 1, 2, 4, 8, 16, 32 and ``REPEAT_BYTES`` bytes arise
  that way, without reading a string again.
* Not every suffix is sorted.  Of the names of ``FIRST_BYTES`` bytes inside a string of
  ``REPEAT_BYTES``, the smallest is its first bucket.  Equal strings have equal first
  buckets, and neighbouring strings mostly share one, so a stretch of them is one row.
* The strings of a stretch together are its context.  A stretch is settled if an earlier
  document has the same context in the same first bucket, or if no other context is in
  there.  The others are refined to ``REPEAT_BYTES``, where suffixes of one bucket are
  equal strings.
* First buckets with very many different strings are sent on string by string.

Documents are read in blocks, and each block first settles what it can itself.  Of a
string that many documents have, a block sends one, so no task gathers all copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.words import mix

#: Bytes in a row that make a repeat, and bytes that name a first bucket.
REPEAT_BYTES, FIRST_BYTES = 50, 16
#: Bytes of text that are read together.
BLOCK_BYTES = 1 << 20
#: Strings of a stretch at most.
STRETCH = 255
#: Stretches of one first bucket that are compared in one place.
BUCKET_STRETCHES = 20_000

_ODD = np.random.default_rng(13).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_NAMES = np.random.default_rng(17).integers(0, 2**64, 256, dtype=np.uint64)
# Both names keep 48 bits.  Their free bytes, and those of the numbers, lie side by side, where compression drops them.
_STRETCHES = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("route", pa.int64()), ("context", pa.int64())])
_STRINGS = pa.schema([("route", pa.int64()), ("doc_id", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()),
                      ("n", pa.int32()), ("data", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def bucket_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place of ``data`` where ``REPEAT_BYTES`` bytes start: the string's first
    bucket, and its bucket at full depth."""
    names, depth = _BYTE_NAMES[data], 1
    while True:
        further = min(depth, (FIRST_BYTES if depth < FIRST_BYTES else REPEAT_BYTES) - depth)
        names = names[:-further] * _ODD[depth] + names[further:]
        depth += further
        if depth == FIRST_BYTES:
            lowest, width = mix(names), 1
            inside = REPEAT_BYTES - FIRST_BYTES + 1
            while width < inside:
                step = min(width, inside - width)
                lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        if depth == REPEAT_BYTES:
            return lowest, mix(names)


def _blocks(texts: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``texts`` in blocks: of all strings of ``REPEAT_BYTES`` bytes in a block the text,
    the place there, and both buckets.  A text longer than a block
    goes on in the next one, with its strings unbroken."""
    pieces, held = [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - REPEAT_BYTES + 1), size):
            piece = text[at:at + size + REPEAT_BYTES - 1]
            if held and held + len(piece) > size:
                yield _strings(pieces)
                pieces, held = [], 0
            if len(piece) >= REPEAT_BYTES:
                pieces.append((row, at, piece))
                held += len(piece)
    if pieces:
        yield _strings(pieces)


def _strings(pieces: list[tuple[int, int, bytes]]):
    data = np.frombuffer(b"".join(p for *_, p in pieces), np.uint8)
    sizes = np.array([len(p) for *_, p in pieces])
    counts, ends = sizes - REPEAT_BYTES + 1, np.cumsum(sizes)
    first, full = bucket_names(data)
    piece, place = _counted(counts)
    at = place + (ends - sizes)[piece]
    row, offset = (np.array([p[i] for p in pieces])[piece] for i in (0, 1))
    return row, place + offset, first[at], full[at]


def _counted(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``n`` entries: each entry's group, and its place there."""
    group = np.repeat(np.arange(len(n)), n)
    return group, np.arange(len(group)) - (np.cumsum(n) - n)[group]


def _stretches(*same: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First indexes and lengths of runs of neighbouring places with equal ``same``."""
    new = np.ones(len(place), bool)
    new[1:] = np.diff(place) != 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    at = np.flatnonzero(new)
    return at, np.diff(np.r_[at, len(place)])


def _later(names: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each entry: whether a smaller ``doc_id`` has its name."""
    order = np.lexsort((doc_ids, names))
    named, ids = names[order], doc_ids[order]
    new, sizes = _stretches(named, place=np.arange(len(named)))
    later = np.empty(len(names), bool)
    later[order] = ids > np.repeat(ids[new], sizes)
    return later


def _texts(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    return ([zlib.decompress(t.as_py()) for t in batch.column("packed")], batch.column("doc_id").to_numpy(),
            batch.column("doc").to_numpy())


def _first_buckets(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Stretches of strings with their first buckets and contexts.  Those that a smaller
    ``doc_id`` of the block has too are repeats and have the context 0."""
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
        doc_ids, docs = batch.column("doc_id").to_numpy(), batch.column("doc").to_numpy()
        for row, place, first, full in _blocks(texts, block):
            at, n = _stretches(row, first, place=place)
            part, inner = _counted(-(-n // STRETCH))  # long stretches in parts
            at, n = at[part] + inner * STRETCH, np.minimum(n[part] - inner * STRETCH, STRETCH)
            sums = np.r_[np.uint64(0), np.cumsum(full * (_ODD[0] + place.astype(np.uint64) * np.uint64(2)), dtype=np.uint64)]
            plain = np.r_[np.uint64(0), np.cumsum(full, dtype=np.uint64)]
            # Places count from the stretch's start, so equal contexts are equal anywhere.
            offset = (place[at].astype(np.uint64) * np.uint64(2)) * (plain[at + n] - plain[at])
            context = mix(sums[at + n] - sums[at] - offset + n.astype(np.uint64)) >> np.uint64(16) | np.uint64(1)
            later = _later(mix(first[at] ^ mix(context)), doc_ids[row[at]])
            route = np.where(later, doc_ids[row[at]], (first[at] & ~np.uint64(0xFFFF)).view(np.int64))
            yield _batch(_STRETCHES, doc_ids[row[at]], place[at] << 32 | n << 24 | docs[row[at]], route,
                         np.where(later, 0, context.view(np.int64)))


def _chosen(texts: list[bytes], places: pa.Array) -> np.ndarray:
    """For all places of the texts, one after the other: whether ``places`` cover them."""
    chosen = []
    for text, found in zip(texts, places):
        found = np.asarray(found.values)
        start, change = found >> 8, np.zeros(len(text) + 1, np.int32)
        np.add.at(change, np.r_[start, start + (found & 255)], np.repeat([1, -1], len(found)))
        chosen.append(np.cumsum(change) > 0)
    return np.concatenate(chosen)


def _full_depth(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The repeats that each text is known to have (rows without ``data``), and the strings
    that are still open, after a block has settled its own ones."""
    for batch in batches:
        texts, doc_ids, docs = _texts(batch)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        edges = np.flatnonzero(np.diff(_chosen(texts, batch.column("repeated")), prepend=False))
        row = np.searchsorted(begins, edges[::2], "right") - 1
        yield _batch(_STRINGS, doc_ids[row], doc_ids[row], docs[row], edges[::2] - begins[row], edges[1::2] - edges[::2],
                     [None] * len(row))
        chosen = _chosen(texts, batch.column("open"))
        texts = [t if len(o) else b"" for t, o in zip(texts, batch.column("open"))]
        for row, place, first, full in _blocks(texts, block):
            on = chosen[begins[row] + place]
            row, place, first, full = row[on], place[on], first[on], full[on]
            later = _later(full, doc_ids[row])
            yield _repeats(doc_ids, docs, row[later], place[later])
            row, place, first = row[~later], place[~later], first[~later]
            at, n = _stretches(row, first, place=place)
            yield _batch(_STRINGS, first[at].view(np.int64), doc_ids[row[at]], docs[row[at]], place[at], n,
                         [texts[r][p:p + k + REPEAT_BYTES - 1] for r, p, k in zip(row[at], place[at], n)])


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) if isinstance(c, np.ndarray) else pa.array(c, f.type)
                                       for c, f in zip(columns, schema)], schema=schema)


def _repeats(doc_ids: np.ndarray, docs: np.ndarray, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Places of repeats in the documents ``row``, neighbours in one row."""
    at, n = _stretches(row, place=place)
    row = row[at]
    return _batch(_STRINGS, doc_ids[row], doc_ids[row], docs[row], place[at], n, [None] * len(n))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among rows in the order of bucket and document.  The rows of a bucket
    with too many stretches (``wide``) leave as single strings, routed by their
    buckets at full depth."""
    seen, seen_ids, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), None  # of the bucket that the last batch ended in
    for batch in batches:
        settled = batch.column("data").is_null()
        yield batch.filter(settled).select(_STRINGS.names)
        batch = batch.filter(pa.compute.invert(settled))
        if not len(batch):
            continue
        route, doc_ids, docs, start, n = (batch.column(i).to_numpy() for i in range(5))
        data, wide = [d.as_py() for d in batch.column("data")], np.asarray(batch.column("wide"))
        row, place = _counted(n)
        _, full = bucket_names(np.frombuffer(b"".join(data), np.uint8))
        full = full[np.repeat(np.cumsum(n + REPEAT_BYTES - 1) - n - REPEAT_BYTES + 1, n) + place]
        on = wide[row]
        if on.any():
            r, p = row[on], place[on]
            yield _batch(_STRINGS, full[on].view(np.int64), doc_ids[r], docs[r], start[r] + p, np.ones(len(r), np.int64),
                         [data[i][k:k + REPEAT_BYTES] for i, k in zip(r, p)])
        row, place, full = row[~on], place[~on], full[~on]
        if route[0] != last:
            seen, seen_ids = seen[:0], seen_ids[:0]
        later = _later(np.r_[seen, full], np.r_[seen_ids, doc_ids[row]])
        later = later[len(seen):]
        yield _repeats(doc_ids, docs, row[later], start[row[later]] + place[later])
        if route[0] != route[-1]:
            seen, seen_ids = seen[:0], seen_ids[:0]
        first = (route[row] == route[-1]) & ~later
        seen, seen_ids, last = np.r_[seen, full[first]], np.r_[seen_ids, doc_ids[row[first]]], route[-1]


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, repeats in batches:
        rows = []
        for text, runs in zip(texts, repeats):
            data = zlib.decompress(text)
            if runs is None or not len(runs):
                rows.append((len(data), 0, 0, data))
                continue
            change = np.zeros(len(data) + 1, np.int32)
            for run in runs:
                change[run["start"]] += 1
                change[run["start"] + run["n"] + REPEAT_BYTES - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            keep = np.r_[0, edges, len(data)]
            rows.append((len(data), int(gone.sum()), len(edges) // 2,
                         b"".join(data[a:b] for a, b in zip(keep[0::2], keep[1::2]))))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_byte_repeats(docs: DataFrame, bucket_stretches: int = BUCKET_STRETCHES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans``, the number of separate stretches that were removed, and ``kept``, the
    bytes that are left.

    A byte goes if it lies in a string of ``REPEAT_BYTES`` bytes that also starts in a
    document with a smaller ``doc_id``, so a document's repeats of itself stay.  What
    is left need not be valid UTF-8.  Null texts are empty, an unknown id comes before all
    others, and rows that are equal in id and text are one document.
    """
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress((t or "").encode()))

    # Part of a place that keeps texts with an equal id apart; it stays empty if there are none.
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1")
    known_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id")
    doc = known_id.bitwiseAND(0) if repeated_ids.isEmpty() else F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 41)
    doc = doc.alias("doc")
    keyed = docs.select(known_id, doc, pack("text").alias("packed"))

    stretches = docs.select(known_id, doc, "text").mapInArrow(partial(_first_buckets, block=block_bytes), _ddl(_STRETCHES))
    bucket, same = Window.partitionBy("route"), Window.partitionBy("route", "context")
    settled = (F.col("context") == 0) | (F.min("doc_id").over(same) < F.col("doc_id"))
    stretches = stretches.withColumn("repeated", settled)
    stretches = stretches.withColumn("open", ~F.col("repeated") & (F.min("context").over(bucket) < F.max("context").over(bucket)))
    places = stretches.where("repeated or open").groupBy("doc_id", F.col("place").bitwiseAND(0x7FFFFF).alias("doc")).agg(
        *[F.collect_list(F.when(F.col(c), F.shiftright("place", 24))).alias(c) for c in ("repeated", "open")])

    strings = keyed.join(places, ["doc_id", "doc"]).mapInArrow(partial(_full_depth, block=block_bytes), _ddl(_STRINGS))
    strings = strings.withColumn("wide", F.count("*").over(bucket) > bucket_stretches).sortWithinPartitions("route", "doc_id")
    strings = strings.mapInArrow(_compare, _ddl(_STRINGS)).withColumn("wide", F.lit(False))
    repeats = strings.repartition("route").sortWithinPartitions("route", "doc_id").mapInArrow(_compare, _ddl(_STRINGS))
    repeats = repeats.groupBy("doc_id", "doc").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    left = keyed.join(repeats, ["doc_id", "doc"], "left").select("doc_id", cut("packed", "repeats").alias("cut"))
    return left.select(F.nullif("doc_id", F.lit(-2**63)).alias("doc_id"), "cut.*")

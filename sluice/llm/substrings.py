"""Removal of passages that repeat across, or inside, documents.

A passage repeats where the same ``REPEAT_WORDS`` consecutive words start at two
places.  Finding such places is the work of a suffix tree over all words: the
suffixes are split by their first words into groups that fit a task, and in each
group's subtree the nodes at the depth of a repeat are the repeated windows.

* Not every suffix is needed.  Of the prefixes that start inside a window, the one
  with the smallest hash is its anchor; equal windows have equal anchors.  Prefixes
  that are an anchor once only lead to no repeat, and their suffixes go no further.
* The suffixes of one anchor are a group.  They are read in the order of the corpus,
  so every window but the first of its kind is a repeat.
* A group that is too large is split further, by document.  What each part has first
  meets the other parts' under a longer prefix, the whole window: there are never
  more of one kind than parts.  So no task gathers a passage's copies, nor all that
  follows a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import mix, run_hashes, word_hashes, word_spans

#: Words in a row that make a repeat, and words of a prefix.
REPEAT_WORDS, PREFIX_WORDS = 20, 6
#: Suffixes of one prefix that are read together.
GROUP_SUFFIXES = 20_000

_SUFFIXES = "doc_id long, doc long, anchor long, start int, windows binary"
_SUFFIX_NAMES = [c.split()[0] for c in _SUFFIXES.split(", ")]
_STRETCHES = "doc_id long, doc long, anchor long, part_key long, start int, windows binary, repeats boolean, n int"
_STRETCH_NAMES = [c.split()[0] for c in _STRETCHES.split(", ")]


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every stretch of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[:len(values) - (width - size)], values[width - size:])


def window_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``words`` (hashes), and all prefixes."""
    prefixes = run_hashes(words, PREFIX_WORDS)
    return _sliding(prefixes, REPEAT_WORDS - PREFIX_WORDS + 1, np.minimum), prefixes


def anchor_places(words: np.ndarray) -> np.ndarray:
    """The anchors of a text, each as often as it occurs at different places."""
    if len(words) < REPEAT_WORDS:
        return np.zeros(0, np.uint64)
    anchors, prefixes = window_anchors(words)
    width = REPEAT_WORDS - PREFIX_WORDS
    padded = np.concatenate([np.zeros(width, np.uint64), anchors, np.zeros(width, np.uint64)])
    return prefixes[_sliding(padded, width + 1, np.maximum) == prefixes]


def _anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([anchor_places(word_hashes((t or "").encode())).view(np.int64) for t in texts], dtype=object)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text whose anchor occurs elsewhere, neighbours with the
    same anchor in one row."""
    for batch in batches:
        found, size = [], 0
        for row, text in enumerate(batch.column(2)):
            words = word_hashes(text.as_py().encode())
            anchors, _ = window_anchors(words)
            shared = np.asarray(batch.column(3)[row].values, np.int64).view(np.uint64)
            places = np.flatnonzero(np.isin(anchors, shared))
            if len(places):
                new = np.flatnonzero(np.r_[True, (np.diff(places) > 1) | (np.diff(anchors[places]) != 0)])
                found.append((np.full(len(new), row), anchors[places[new]], places[new],
                              np.diff(np.r_[new, len(places)]), run_hashes(words, REPEAT_WORDS)[places]))
                size += len(places)
            if found and (size > 1 << 20 or row == len(batch) - 1):
                rows, anchors, starts, sizes, windows = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(i).take(pa.array(rows)) for i in (0, 1)], pa.array(anchors.view(np.int64)),
                    pa.array(starts.astype(np.int32)), _binary(windows, sizes)], _SUFFIX_NAMES)
                found, size = [], 0


def _binary(windows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cells of ``sizes`` windows each, 8 bytes a window."""
    ends = np.r_[0, np.cumsum(sizes) * 8].astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(windows)])


def _split_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of group and corpus: stretches of windows that are the
    first of their kind in the group, and stretches that repeat earlier ones."""
    seen, last = np.zeros(0, np.uint64), (None, None, None)  # of the group that the last batch ended in
    for batch in batches:
        if not len(batch):
            continue
        doc, group, start = (batch.column(i).to_numpy() for i in (1, 3, 4))
        sizes = np.array([len(c.as_buffer()) // 8 for c in batch.column(5)])
        windows = np.frombuffer(b"".join(c.as_buffer() for c in batch.column(5)), np.uint64)
        row = np.repeat(np.arange(len(batch)), sizes)
        place = np.arange(len(windows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # A row that is in the corpus twice is one document.
        again = np.r_[(doc[0], group[0], start[0]) == last,
                      (doc[1:] == doc[:-1]) & (group[1:] == group[:-1]) & (start[1:] == start[:-1])]
        use = ~again[row]
        row, place, windows = row[use], place[use], windows[use]
        kinds = mix(windows ^ mix(group.view(np.uint64)[row]))
        first = np.zeros(len(kinds), bool)
        first[np.unique(kinds, return_index=True)[1]] = True
        if group[0] == last[1]:
            first &= ~np.isin(kinds, seen)
        else:
            seen = seen[:0]
        tail = kinds[(group[row] == group[-1]) & first]
        seen = np.concatenate([seen, tail]) if group[0] == group[-1] else tail
        last = doc[-1], group[-1], start[-1]
        if len(kinds):
            new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (first[1:] != first[:-1])])
            sizes, rows = np.diff(np.r_[new, len(kinds)]), pa.array(row[new])
            yield pa.RecordBatch.from_arrays([
                *[batch.column(i).take(rows) for i in (0, 1, 2, 3)], pa.array((start[row[new]] + place[new]).astype(np.int32)),
                _binary(windows, sizes), pa.array(~first[new]), pa.array(sizes.astype(np.int32))], _STRETCH_NAMES)


def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, repeats in batches:
        rows = []
        for text, runs in zip(texts, repeats):
            data = (text or "").encode()
            starts, _ = word_spans(data)
            if runs is None or not len(runs):
                rows.append((len(starts), 0, None))
                continue
            change = np.zeros(len(starts) + 1, np.int64)
            for run in runs:
                change[run["start"]] += 1
                change[run["start"] + run["n"] + REPEAT_WORDS - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            cuts = np.r_[starts, len(data)][edges]
            keep = np.r_[0, cuts, len(data)]
            rows.append((len(starts), int(gone.sum()),
                         b"".join(data[a:b] for a, b in zip(keep[0::2], keep[1::2])).decode()))
        yield pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``docs`` with the text that is left, and ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``REPEAT_WORDS`` words that also starts
    earlier: in a document with a smaller ``doc_id``, or further up in its own.  White
    space around the words that stay is kept, and so is the row of a document that
    loses all its words.  Null texts stay null.  Rows that are equal in id and text
    are one document; an unknown id comes before all others.
    """
    keyed = docs.withColumn("__doc", F.xxhash64("doc_id", "text"))
    places = keyed.select(F.col("__doc").alias("doc"), F.explode(F.pandas_udf(_anchors, "array<long>")("text")).alias("anchor"))
    counts = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = places.join(counts.select("anchor"), "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    suffixes = (keyed.join(shared, F.col("__doc") == F.col("doc"))
                .select(F.col("doc_id").cast("long"), "doc", "text", "anchors").mapInArrow(_suffixes, _SUFFIXES))

    parts = counts.where(F.col("n") > group_suffixes).select("anchor", F.ceil(F.col("n") / group_suffixes).alias("parts"))
    part_key = F.when(F.col("parts").isNull(), F.col("anchor")).otherwise(F.xxhash64("anchor", F.pmod("doc", "parts")))
    stretches = _read_groups(suffixes.join(parts, "anchor", "left").withColumn("part_key", part_key))
    firsts = (stretches.where("not repeats and part_key != anchor").withColumn("at", F.explode(F.expr("sequence(0, n - 1)")))
              .withColumn("start", F.col("start") + F.col("at")).withColumn("windows", F.expr("substring(windows, 8 * at + 1, 8)"))
              .withColumn("part_key", F.xxhash64("anchor", "windows")))
    repeats = stretches.where("repeats").union(_read_groups(firsts).where("repeats"))
    repeats = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("__repeats"))

    left = keyed.join(repeats, F.col("__doc") == F.col("doc"), "left")
    left = left.withColumn("__left", F.pandas_udf(_without, "n_words long, n_removed long, text string")("text", "__repeats"))
    columns = [F.coalesce("__left.text", "text").alias(c) if c == "text" else F.col(c)
               for c in docs.columns if c not in ("n_words", "n_removed")]
    return left.select(*columns, "__left.n_words", "__left.n_removed")


def _read_groups(suffixes: DataFrame) -> DataFrame:
    """Repeats and first windows of each ``part_key``, whose suffixes one task reads
    in the order of the corpus."""
    ordered = suffixes.repartition("part_key").sortWithinPartitions("part_key", "doc_id", "doc", "start")
    return ordered.select("doc_id", "doc", "anchor", "part_key", "start", "windows").mapInArrow(_split_repeats, _STRETCHES)

"""Finding benchmark questions and answers inside documents.

All runs of ``window`` words of the benchmark's items go into one Aho-Corasick
automaton, which reads every document once, whatever the number of items.
Case, punctuation and white space do not matter; what is found is reported in
offsets of the original text.  A benchmark too large for one automaton is split
into blocks, each with its own, that read the documents one after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

#: Words that must match in a row; a shorter item must match as a whole.
WINDOW_WORDS = 10
#: About how many bytes of benchmark text go into one automaton on every executor.
BLOCK_BYTES = 32 << 20

#: Letters in lower case, digits and bytes of non-ASCII letters stay; all else separates words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_HITS = ("n_words long, n_hit long, items array<string>, "
         "spans array<struct<start: int, end: int>>")


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[str, tuple[int, set]]:
    """Every run of ``window`` words of the items as a padded string, with its
    number of words and the ids of the items that have it."""
    found: dict[str, tuple[int, set]] = defaultdict(lambda: (0, set()))
    for item, text in items:
        words = (text or "").encode().translate(_NORMAL).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            key = f" {b' '.join(words[i:i + size]).decode('latin-1')} "
            found[key] = size, found[key][1] | ({item} if item is not None else set())
    return dict(found)


def build_automaton(windows: dict[str, tuple[int, set]]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for key, (size, ids) in windows.items():
        automaton.add_word(key, (len(key), size, ids))
    if windows:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton) -> tuple[int, int, list, list]:
    """Number of words, of words inside occurrences, item ids, and spans."""
    data = (text or "").encode()
    words = data.translate(_NORMAL).split()
    if not words or not len(automaton):
        return len(words), 0, [], []
    padded = f" {b' '.join(words).decode('latin-1')} "
    runs: list[list[int]] = []
    items: set = set()
    at = last = 0
    for end, (length, size, ids) in automaton.iter(padded):
        last += padded.count(" ", at, end)  # words that end at or before this match
        at = end
        start = last - size
        items |= ids
        while runs and start <= runs[-1][1]:
            start = min(start, runs.pop()[0])
        runs.append([start, last])
    if not runs:
        return len(words), 0, [], []
    places = [m.span() for m in _WORD.finditer(data)]
    spans = [{"start": len(data[:places[a][0]].decode()), "end": len(data[:places[b - 1][1]].decode())}
             for a, b in runs]
    return len(words), sum(b - a for a, b in runs), sorted(items), spans


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The distinct items (id as a string, text) in blocks of about ``block_bytes``
    bytes of text; at least one block, which may be empty."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def block_hits(text: Column, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> Column:
    """A struct for each text: ``n_words``, ``n_hit`` (words inside an occurrence
    of any item's window), ``items`` (ids of the items found, sorted as strings)
    and ``spans`` (character offsets of the occurrences, joined where they meet).

    Items without words match nothing, items without an id are not listed, and a
    null text has no words.
    """
    @F.pandas_udf(_HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(item_windows(items, window))
        for texts in batches:
            yield pd.DataFrame([scan(t, automaton) for t in texts],
                               columns=["n_words", "n_hit", "items", "spans"])

    return hits.asNondeterministic()(text)  # so that it runs once for filters and columns


def _united(texts: pd.Series, one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """The hits of two blocks in the same texts as one."""
    rows = []
    for text, n_words, items, more_items, spans, more_spans in zip(
            texts, one["n_words"], one["items"], other["items"], one["spans"], other["spans"]):
        joined, n_hit, text = [], 0, text or ""
        for span in sorted([*spans, *more_spans], key=lambda s: s["start"]):
            # Spans meet where no word lies between them.
            if joined and not _WORD.search(text[joined[-1]["end"]:span["start"]].encode()):
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(dict(span))
        for span in joined:
            n_hit += len(_WORD.findall(text[span["start"]:span["end"]].encode()))
        rows.append((n_words, n_hit, sorted({*items, *more_items}), joined))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and the fields of :func:`block_hits` for the whole benchmark
    (``item_id`` and ``text``), one row per row of ``docs``."""
    found = None
    for items in benchmark_blocks(benchmark, block_bytes):
        if found is None:
            found = docs.select("doc_id", "text", block_hits(F.col("text"), items, window).alias("hits"))
        else:  # written in between, so that a worker never holds two automata
            found = cut_lineage(found, "benchmark-hits").withColumn("more", block_hits(F.col("text"), items, window))
            found = found.select("doc_id", "text", F.pandas_udf(_united, _HITS)("text", "hits", "more").alias("hits"))
    return found.select("doc_id", "hits.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` in which no item's window occurs, with their columns."""
    for i, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        docs = cut_lineage(docs, "benchmark-free") if i else docs
        docs = docs.withColumn("__hits", block_hits(F.col("text"), items, window)).where("__hits.n_hit = 0").drop("__hits")
    return docs

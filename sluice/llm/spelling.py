"""Groups of words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Comparing all words with each other would not scale, so the neighbourhood
of each word is generated and looked up:

1. A Bloom filter holds the vocabulary, in one part for each length of words.  The
   bits of a word lie in a single 64-bit block, so that a lookup reads one number.
2. Every word's edits are looked up in the part of their length.  A replaced letter
   keeps the length; a deleted one is looked up among the shorter words, which also
   finds every insertion, from its other end.
3. Only edits that the filter may hold are shuffled, to a join with the vocabulary
   that removes the false ones.

The filter has an upper size.  A vocabulary that outgrows it makes more false edits,
which the join removes, and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import mix
from sluice.session import cut_lineage

#: Letters of a word: Latin ones with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Code points of a word, and its occurrences, from which it is in the vocabulary.
LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5
#: Times more frequent than a word a near one must be to be its form.
FORM_RATIO = 5
#: Bits of the filter for each word, and its 64-bit blocks at most (32 MB).
BITS_PER_WORD, MAX_BLOCKS = 24, 1 << 22
#: Edits looked up at once.
LOOKUPS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def long_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each run of ``least`` or more letters in the texts,
    A-Z in lower case.  Texts without such a run (null ones, too) give no row."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a word a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _values(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + np.uint64(1))


def _place(length: int) -> np.ndarray:
    """Factors of a word's letters by place; a word's hash is the sum of the products."""
    return _PLACE[:length] if length <= len(_PLACE) else np.cumprod(np.full(length, _PLACE[0]))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word among ``blocks``, and its four bits there."""
    spread = mix(hashes)
    mask = np.zeros(len(spread), np.uint64)
    for k in range(4):
        mask |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
    return ((spread >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), mask


def _by_length(words: pd.Series) -> Iterator[tuple[int, list[str]]]:
    for length, same in words.groupby(words.str.len(), sort=False):
        yield int(length), same.tolist()


def vocabulary_filter(words: DataFrame) -> dict[int, np.ndarray]:
    """The Bloom filter of ``words``: blocks by length of word."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    wanted = sum(sizes.values()) * BITS_PER_WORD / 64
    blocks = {length: 1 + int(n * BITS_PER_WORD / 64 * min(1.0, MAX_BLOCKS / wanted)) for length, n in sizes.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in _by_length(batch["word"]):
                block, mask = _bits(_values(_letters(same)) @ _place(length), blocks[length])
                yield pd.DataFrame({"length": length, "block": block, "mask": mask.view(np.int64)})

    placed = words.select("word").mapInPandas(place, "length int, block long, mask long")
    rows = placed.groupBy("length", "block").agg(F.bit_or("mask").alias("mask")).toPandas()
    filled = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for length, part in rows.groupby("length"):
        filled[int(length)][part["block"].to_numpy()] = part["mask"].to_numpy(np.int64).view(np.uint64)
    return filled


def possible_edits(words: list[str], alphabet: np.ndarray, known: dict[int, np.ndarray]) -> Iterator[tuple[str, str, bool]]:
    """Of ``words`` of equal length: each word, an edit of it that ``known`` may hold,
    and whether the edit lost a letter."""
    letters, length = _letters(words), len(words[0])
    values, place = _values(letters), _place(length)
    terms = values * place
    whole = terms.sum(1, dtype=np.uint64)

    def held(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        block, mask = _bits(hashes.ravel(), len(blocks))
        return ((blocks[block] & mask) == mask).reshape(hashes.shape)

    if length - 1 in known:
        behind = np.cumsum(terms[:, ::-1], 1)[:, ::-1]  # from each letter to the word's end
        shorter = whole[:, None] - behind + (behind - terms) * _BACK
        on = held(shorter, known[length - 1])
        on[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # of equal neighbours, one is enough
        for i, at in zip(*np.nonzero(on)):
            yield words[i], words[i][:at] + words[i][at + 1:], True
    new = _values(alphabet)
    for at in range(length):
        on = held(whole[:, None] + (new[None, :] - values[:, at, None]) * place[at], known[length])
        on &= letters[:, at, None] != alphabet[None, :]
        for i, k in zip(*np.nonzero(on)):
            yield words[i], words[i][:at] + chr(alphabet[k]) + words[i][at + 1:], False


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, from both sides: ``word``, ``near`` and ``near_n``, for
    a table of different words (``word``) and their numbers of occurrences (``n``)."""
    known = words.sparkSession.sparkContext.broadcast(vocabulary_filter(words))
    used = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().toPandas()
    alphabet = np.array(sorted(map(ord, used["letter"])), np.uint32)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in _by_length(batch["word"]):
                step = max(1, LOOKUPS // max(1, len(alphabet), length))
                for i in range(0, len(same), step):
                    yield pd.DataFrame(possible_edits(same[i:i + step], alphabet, known.value),
                                       columns=["word", "edit", "shorter"])

    edits = words.select("word").mapInPandas(look_up, "word string, edit string, shorter boolean")
    pairs = edits.join(words.select(F.col("word").alias("edit")), "edit")
    both = F.when(F.col("shorter"), F.array(F.struct("word", F.col("edit").alias("near")),
                                            F.struct(F.col("edit").alias("word"), F.col("word").alias("near")))
                  ).otherwise(F.array(F.struct("word", F.col("edit").alias("near"))))
    pairs = pairs.select(F.inline(both))
    return pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS,
                      least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """One row per word of the vocabulary of ``occurrences`` (rows with a ``word``):

    ``word`` and ``n``, its occurrences; ``n_near``, the number of near words;
    ``form`` and ``form_n``, the most frequent near word (of equal ones the first in
    code-point order) if it is ``FORM_RATIO`` times as frequent, else null; and
    ``root``, the last word that forms lead to, which is the word itself without one.

    Null words and those that are too short or too rare are left out.  An empty table
    gives an empty one.
    """
    long = occurrences.where(F.char_length("word") >= least_letters)
    words = cut_lineage(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_occurrences), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` of the words that have a form.  Each round doubles the
    forms that are followed; a form is more frequent than its word, so none leads back."""
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut_lineage(steps.join(further, "root", "left"), "form-steps")
        steps = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next is not null").isEmpty():
            return steps

"""Quality rules that work line by line before they judge a document.

Each line is checked for symbols, shouting, menus, boilerplate phrases, repeated
words and a missing end mark.  Lines that fail are removed, and a document that
loses too much of its text that way is rejected.  Everything here is a DataFrame
expression over the text; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a pattern.
SPACES = r"[\x20\x09-\x0D]+"
#: Characters that make up markup, tables and menus rather than sentences.
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of navigation and legal footers.
BOILERPLATE = (r"(?i)\b(accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
               r"all rights reserved|click here|sign (in|up)|log ?in|subscribe|enable javascript|"
               r"read more|share this|skip to content|back to top)\b")
#: A line's last characters when it ends as a sentence or a heading before a list does.
END_MARK = (r"[.!?…:;\x{37E}\x{589}।॥؟؛۔܀።፧፨།༎၊။។៕᠃᱾꓿꛳。．！？：；｡]"
            r"[\"'”’»›)\]」』）】]*\s*$")
#: A line's last letter in a script whose sentences end without a mark.
UNMARKED = r"[\p{IsThai}\p{IsLao}][^\p{L}]*$"
#: Characters from which a line without an end mark counts as text that was cut off.
SHORT_LINE = 120
#: Share of its characters that a document may lose with its failing lines.
MAX_LOST = 0.3
#: Words below which a document says too little.
MIN_WORDS = 50


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, run: int = 3) -> Column:
    """Words inside runs of ``run`` words that occur more than once in ``words``."""
    def hashes(w):
        last = F.size(w) - run
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(run)]))

    def covered(runs):
        same = lambda e, k: F.coalesce(e["h"] == F.get(runs, k)["h"], F.lit(False))
        twice = F.filter(runs, lambda e, k: same(e, k - 1) | same(e, k + 1))
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-run).alias("last")),
                           lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(run))).alias("n"), i.alias("last")),
                           lambda a: a["n"])

    def count(h):
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(ordered, covered))

    return let(words, lambda w: F.when(F.size(w) < run, 0).otherwise(let(hashes(w), count))).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is no running text."""
    chars = F.char_length(line)
    symbols = chars - F.char_length(F.regexp_replace(line, SYMBOLS, ""))
    shouts = (chars > 20) & (F.upper(line) == line) & (F.lower(line) != line)
    repeats = let(F.split(line, " "), lambda w: (F.size(w) >= 10) & (F.size(F.array_distinct(w)) * 3 < F.size(w)))
    return ((symbols * 20 > chars) | shouts | ((chars < SHORT_LINE) & ~line.rlike(END_MARK) & ~line.rlike(UNMARKED)) | line.rlike(BOILERPLATE) | repeats)


def judge_lines(docs: DataFrame, max_lost: float = MAX_LOST, min_words: int = MIN_WORDS) -> DataFrame:
    """Counts and verdict for each row of ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in runs of three that occur more than once);
    ``base_failed`` for too few words or mostly repeated ones; ``lost``, the share
    of characters in failing lines; ``cleaned``, the text without those lines; and
    ``kept``.  A null text has no words and is rejected.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.char_length(F.array_join(x, "")).alias("chars"),
            F.array_join(F.filter(x, lambda y: ~line_fails(y)), "\n").alias("cleaned"))).alias("l"))
    lost = 1 - F.char_length(F.regexp_replace("l.cleaned", "\n", "")) / F.greatest("l.chars", F.lit(1))
    n, repeated = F.col("w.n_words"), F.col("w.n_repeat_words")
    failed = (n < min_words) | (repeated * 100 > n * 50)
    return counted.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
                          failed.alias("base_failed"), (~failed & (lost <= max_lost)).alias("kept"),
                          lost.alias("lost"), "l.cleaned")

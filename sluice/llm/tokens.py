"""Exact token counts and token ids of whole texts.

The tokenizers meant here cut a text at white space before they merge letters.
So the place between a word and the white space behind it is a token boundary,
whatever stands further left or right.  Texts of usual length are encoded piece
by piece between such places, with a memory of the pieces seen before.  Huge
texts are encoded in overlapping chunks with offsets; neighbouring chunks are
spliced at such a place in their overlap where both encodings agree, and the
overlap is widened until there is one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of more characters are encoded in chunks of this size.
CHUNK_CHARS = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 1 << 10
#: Tokens behind a boundary that must agree before two chunks are spliced.
AGREEING_TOKENS = 4
#: Pieces that one Python worker remembers before its memory starts afresh.
MEMORY_PIECES = 1 << 20

# Python also counts \x1c-\x1f as white space; tokenizers do not.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: How byte-level tokenizers cut a text before they merge bytes.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BOUNDARY = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")


class TextEncoder:
    """Token ids of texts as the tokenizer file at ``path`` gives them, without
    added begin or end tokens; special tokens written out in a text are found.

    ``pack`` turns the ids of a piece into what is kept for it, such as their
    number; ``encode`` returns a list of these in text order.
    """

    def __init__(self, path: str, pack, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.pre_tokenizer is None:
            raise ValueError(f"{path} does not cut texts at white space")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pack, self.chunk_chars, self.overlap_chars = pack, chunk_chars, overlap_chars
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = byte_merger(self.tokenizer)
        self.exact: dict[str, object] = {}
        self.spaced: dict[str, object] = {}

    def encode(self, text: str) -> list:
        if len(text) > self.chunk_chars:
            return [self.pack(ids) for ids in self.chunks(text)]
        if len(self.exact) + len(self.spaced) > MEMORY_PIECES:
            self.exact.clear()
            self.spaced.clear()
        # Cut before each space and line end.  This is right unless white space
        # stands in front of the cut; then a piece is empty or ends in white space.
        first, *rest = text.replace("\n", " \n").split(" ")
        found = [*map(self.spaced.get, rest)]
        if None in found:
            places = [i for i, f in enumerate(found) if f is None]
            new = [*{rest[i] for i in places}]
            if not all(p and not p[-1].isspace() for p in new):
                return self.by_pattern(text)
            self.learn(self.spaced, new, [p if p[0] == "\n" else " " + p for p in new])
            for i in places:
                found[i] = self.spaced[rest[i]]
        if not first or first[-1].isspace():
            return self.by_pattern(text)
        if first not in self.exact:
            self.learn(self.exact, [first], [first])
        return [self.exact[first], *found]

    def by_pattern(self, text: str) -> list:
        """Pieces for any white space, cut by a pattern."""
        pieces = _PIECE.findall(text)
        new = [*{p for p in pieces if p not in self.exact}]
        self.learn(self.exact, new, new)
        return [self.exact[p] for p in pieces]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def learn(self, memory: dict, keys: list[str], pieces: list[str]) -> None:
        """Remember what is kept for each piece.  Many are encoded at a time,
        with a special token between them to tell them apart."""
        if self.merger:
            plain, whole = self.merger.encode_ordinary, self.merger.encode
            for key, piece in zip(keys, pieces):
                ids = whole(piece, allowed_special="all") if "<" in piece else plain(piece)
                memory[key] = self.pack(np.array(ids, np.uint32))
            return
        between = self.special[0] if self.special else None
        alone = [not between or "<" in p or any(s in p for s in self.special) for p in pieces]
        joined = [i for i, a in enumerate(alone) if not a]
        for at in range(0, len(joined), 512):
            group = joined[at:at + 512]
            ids = self.ids("".join(between + pieces[i] for i in group))
            starts = np.flatnonzero(ids == self.tokenizer.token_to_id(between)) + 1
            for i, a, b in zip(group, starts, [*(starts[1:] - 1), len(ids)]):
                memory[keys[i]] = self.pack(ids[a:b])
        for i, a in enumerate(alone):
            if a:
                memory[keys[i]] = self.pack(self.ids(pieces[i]))

    def span(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text[start:end]`` and where their tokens start in ``text``."""
        got = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return np.array(got.ids, np.uint32), np.array([a for a, _ in got.offsets], np.int64) + start

    def chunks(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a huge text, chunk by chunk."""
        begin, skip, end = 0, 0, min(len(text), self.chunk_chars + self.overlap_chars)
        left = self.span(text, begin, end)
        while end < len(text):
            width = self.overlap_chars
            following = end - width
            right_end = min(len(text), following + self.chunk_chars + width)
            right = self.span(text, following, right_end)
            at = splice(text, left, right, following, end)
            while at is None and end < len(text):
                width *= 4
                end = min(len(text), following + width)
                left = self.span(text, begin, end)
                if end > right_end:
                    right_end = min(len(text), end + self.chunk_chars)
                    right = self.span(text, following, right_end)
                at = splice(text, left, right, following, end)
            if at is None:
                break  # the left chunk has grown to the end of the text
            yield left[0][skip:at[0]]
            left, skip, begin, end = right, at[1], following, right_end
        yield left[0][skip:]


def byte_merger(tokenizer):
    """The same tokenizer in a library that merges single words faster, or None.

    It merges the pair with the lowest id first.  That is the same for a byte-level
    tokenizer whose merges are numbered in their order behind the 256 bytes."""
    spec = json.loads(tokenizer.to_str())
    model, cut = spec["model"], spec["pre_tokenizer"]
    plain = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", ())]
    if (spec["normalizer"] or cut != plain or model["type"] != "BPE" or model["end_of_word_suffix"]
            or any(model["vocab"].get(token) != 256 + i for i, token in enumerate(merged))):
        return None
    import tiktoken

    # Bytes that are no printable Latin-1 character are written as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.get, t)): i for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("merger", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def worker_encoder(*options) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that its memory lasts."""
    return TextEncoder(*options)


def splice(text: str, left: tuple, right: tuple, start: int, end: int) -> tuple[int, int] | None:
    """Numbers of the tokens at which ``left`` may stop and ``right`` go on: the
    first ones behind a white-space boundary in ``text[start:end]`` from which
    both chunks have the same tokens at the same places."""
    for found in _BOUNDARY.finditer(text, start + 1, end):
        i, j = (int(np.searchsorted(starts, found.start())) for _, starts in (left, right))
        a, b = slice(i, i + AGREEING_TOKENS), slice(j, j + AGREEING_TOKENS)
        if i + AGREEING_TOKENS < len(left[0]) and all(np.array_equal(x[a], y[b]) for x, y in zip(left, right)):
            return i, j
    return None


def token_count(text: Column, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> Column:
    """Tokens of the whole text; null and empty texts have none.

    ``tokenizer_path`` must lead to the same file on every executor."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(tokenizer_path, len, chunk_chars, overlap_chars)
        for texts in batches:
            yield pd.Series([sum(encoder.encode(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it has more than
    ``limit`` tokens.  One row per row of ``docs``; a null text counts as empty."""
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Words of UTF-8 texts and 64-bit hashes of word runs, vectorised with numpy.

A word is a longest run of bytes other than space and ``\\x09-\\x0D``.  Hashes
are polynomials over bytes (or over word hashes) modulo 2**64, so any run's
hash follows from two prefix sums, whatever its length.
"""

from __future__ import annotations

import re

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Lower-cases the ASCII letters of UTF-8 bytes and leaves all else alone.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Bytes hashed at once; bounds the arrays made for very long texts.
BLOCK = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 12, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                                  for b in self.bases)
        return self.up, self.down


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts, ends, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[np.frombuffer(data, np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``data``, in order."""
    parts, at = [], 0
    while at < len(data):
        cut = SPACE.search(data, at + BLOCK)
        end = cut.start() if cut else len(data)
        block = data[at:end]
        starts, ends = word_spans(block)
        parts.append(_range_hashes(_BYTE_VALUES[np.frombuffer(block, np.uint8)],
                                   starts, ends, _BYTE_POWERS))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    first = np.arange(n)
    return _range_hashes(words, first, first + length, _WORD_POWERS)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text
    is one run of all its words, and a text without words has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(words, min(length, len(words))))

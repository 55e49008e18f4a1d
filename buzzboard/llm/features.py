"""Hashed features of whole texts, computed with array operations: words, word beginnings, character n-grams."""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
BASE = 0x9E3779B97F4A7C15

_LETTER = np.zeros(128, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


#: Powers of the hash base and of its inverse, modulo 2^64, by the bits of their number.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    if bits not in _POWERS:
        both = np.ones((2, 1 << bits), "u8")
        both[:, 1:] = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], "u8")
        _POWERS[bits] = tuple(np.cumprod(both, axis=1, dtype="u8"))
    return _POWERS[bits]


class Characters:
    """Code points of a text, with a hash of any span of them in constant time."""

    def __init__(self, text: str | None):
        self.codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        self.power, self.inverse = _powers(max(16, len(self.codes).bit_length()))
        sums = np.cumsum((self.codes.astype("u8") + np.uint64(1)) * self.power[: len(self.codes)], dtype="u8")
        self.sums = np.concatenate([np.zeros(1, "u8"), sums])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs where ``inside`` holds."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype("i1")))
        return edges[::2], edges[1::2]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs without ASCII white space."""
        return self.spans((self.codes != 32) & ((self.codes < 9) | (self.codes > 13)))

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ASCII letters and characters beyond ASCII."""
        return self.spans(_LETTER[np.minimum(self.codes, 127)] | (self.codes > 127))


def buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    """A bucket for each hash; features of different ``kind`` fall into different ones."""
    mixed = (hashes ^ (hashes >> np.uint64(29)) ^ np.uint64(kind << 40)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype("i4")


def word_presence(text: str | None, beginnings: range = range(4, 8)) -> np.ndarray:
    """Buckets of the distinct lower-cased letter runs, and of the first characters of longer ones.

    A beginning counts only where the word goes on, so that inflected and compound forms of a
    word are told from the word itself.
    """
    chars = Characters((text or "").lower())
    starts, ends = chars.letters()
    found = [buckets(chars.hashes(starts, ends), 1)]
    for size in beginnings:
        longer = starts[ends - starts > size]
        found.append(buckets(chars.hashes(longer, longer + size), 2))
    return np.unique(np.concatenate(found))


def word_grams(chars: Characters) -> np.ndarray:
    """Buckets of all words, case and marks kept."""
    return buckets(chars.hashes(*chars.words()), 3)


def character_grams(chars: Characters, size: int = 3) -> np.ndarray:
    """Buckets of all character n-grams of ``size``."""
    starts = np.arange(max(0, len(chars.codes) - size + 1))
    return buckets(chars.hashes(starts, starts + size), 4)

"""Whole texts of an Arrow batch as flat numpy arrays.

Texts are handled in slices of about a million characters, so memory stays
bounded by the slice or by the longest single text, never by the batch.
Words are runs of anything but the ASCII white space U+0020 and
U+0009-U+000D; lines end at U+000A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np

SLICE_CHARS = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def sliced(texts: list[str | None], rows: int = 1 << 30) -> Iterator[tuple[int, list[str]]]:
    """The texts in consecutive slices of at most ``rows``, each with the
    number of its first row; null counts as empty."""
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS or row - first == rows - 1 or row == len(texts) - 1:
            yield first, [t or "" for t in texts[first:row + 1]]
            first, size = row + 1, 0


class Texts:
    """Characters, words and lines of some texts as flat arrays.

    ``chars`` holds every text followed by one line end, so no word, line or
    run of characters reaches over the end of a text.
    """

    def __init__(self, texts: list[str], fold_case: bool = False) -> None:
        joined = "\n".join(texts) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        if fold_case:
            chars = chars + ((chars - np.uint32(65)) < 26) * np.uint32(32)
        self.chars = chars
        self.count = len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.start = np.cumsum(lengths) - lengths

    @cached_property
    def space(self) -> np.ndarray:
        return ((self.chars - np.uint32(9)) < 5) | (self.chars == 32)

    @cached_property
    def word_start(self) -> np.ndarray:
        return np.flatnonzero(~self.space & np.append(True, self.space[:-1]))

    @cached_property
    def word_end(self) -> np.ndarray:
        return np.flatnonzero(self.space & ~np.append(True, self.space[:-1]))

    @cached_property
    def first_word(self) -> np.ndarray:
        """First word of each text, and at last the number of all words."""
        return np.append(np.searchsorted(self.word_start, self.start), len(self.word_start))

    @cached_property
    def words(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first_word)

    def word_text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(self.count), self.words)

    def per_text(self, flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        """How many of the flagged items each text has; ``of``: their texts."""
        return np.bincount(of[flags], minlength=self.count)

    def _hashed(self, start: np.ndarray, drop: np.ndarray | None) -> np.ndarray:
        """A 64-bit hash of the characters from each start to the next."""
        if not len(start):
            return np.zeros(0, np.uint64)
        head, n = start[0], len(self.chars)
        place = np.arange(head, n) - np.repeat(start, np.diff(start, append=n))
        x = mixed(self.chars[head:].astype(np.uint64) | (place.astype(np.uint64) << np.uint64(21)))
        if drop is not None:
            x[drop[head:]] = 0
        return mixed(np.add.reduceat(x, start - head))

    def word_hashes(self) -> np.ndarray:
        return self._hashed(self.word_start, self.space)

    def line_starts(self) -> np.ndarray:
        ends = np.flatnonzero(self.chars == 10)
        return np.concatenate(([0], ends[:-1] + 1))

    def line_hashes(self, starts: np.ndarray) -> np.ndarray:
        return self._hashed(starts, None)


class CharTable:
    """Code points in lower case, and 0 for those that fail a test.  Each is
    looked up once for each Python process."""

    def __init__(self, test: Callable[[str], bool]) -> None:
        self.test = test
        self.folded: np.ndarray | None = None

    def __call__(self, chars: np.ndarray) -> np.ndarray:
        if self.folded is None:
            self.folded = np.full(0x110000, -1, np.int32)
        out = self.folded[chars]
        if (out < 0).any():
            for c in np.unique(chars[out < 0]).tolist():
                low = chr(c).lower()
                self.folded[c] = (ord(low) if len(low) == 1 else c) if self.test(chr(c)) else 0
            out = self.folded[chars]
        return out


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring hashes."""
    n = max(0, len(hashes) - length + 1)
    out, done = np.zeros(n, np.uint64), 0
    run, size, factor = hashes, 1, 0x9E3779B97F4A7C15
    # Runs double in size; those whose sizes add up to the length are joined.
    while n and done < length:
        if length & size:
            out = out * np.uint64(factor) + run[done:done + n]
            done += size
        if done < length:
            run = run[:-size] * np.uint64(factor) + run[size:]
            size, factor = 2 * size, factor * factor % (1 << 64)
    return mixed(out)


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether it occurs twice or more, and whether it
    occurred at an earlier index."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    again = np.zeros(len(values), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again

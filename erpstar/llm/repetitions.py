"""Runs of words that repeat with a period, found on a grammar of the text.

Pairs of neighbouring words, then of the symbols that replace them, are replaced
again and again, frequent pairs first, until each text is a single symbol.
Equal parts of a text thus share one symbol.  A run that is longest in the text
lies across the middle of the smallest symbol around it, so runs are looked for
only across the middle of each distinct symbol, once, and then moved to every
place where that symbol stands.  What lies inside a longer run of the same
period is dropped at the end.

All texts of a batch are worked on together as flat arrays.  A run is searched
at the places where three words next to a symbol's middle occur again inside the
symbol: a run of 12 words or more has such a pair of places, one period apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erpstar.llm.texts import Texts, mixed, repeated, sliced, windows

#: The shortest run that counts, in words; it also holds its period twice.
SHORTEST = 12
#: Places compared at a time.
BLOCK = 1 << 20
#: Equal stretches are measured in steps of up to two to this power.
STEP_BITS = 10
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many parts each: the item of every part, and its number there."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Symbols:
    """Distinct symbols by an example in the text (``start``, ``middle``,
    ``end``), and all places of the symbols: ``place`` from ``first`` to the
    next symbol's."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    place: np.ndarray
    first: np.ndarray


def pair_grammar(words: np.ndarray, text: np.ndarray) -> Symbols:
    """Replace pairs until every text is one symbol.

    ``words`` are hashes that differ between texts, ``text`` the text of each.
    In each step a pair gives way to a neighbour that is more frequent, so
    equal stretches are replaced alike except near their ends.  Once no pair
    repeats, neighbours are joined two by two.
    """
    symbol, at = words, np.arange(len(words))
    names, starts, middles, ends = [], [], [], []
    while True:
        joins = text[at[1:]] == text[at[:-1]]
        if not joins.any():
            break
        pair = mixed(symbol[:-1] * _A + symbol[1:] * _B)
        pair_of, count = np.unique(pair, return_inverse=True, return_counts=True)[1:]
        count = np.where(joins, count[pair_of], 0)
        if count.max() > 1:
            weight = np.where(count > 1, np.minimum(count, 1 << 20).astype(np.uint64) << np.uint64(43) | pair >> np.uint64(21), np.uint64(0))
            # Of a chain of equal pairs, which overlap, only every other one counts.
            chain = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            weight[(np.arange(len(pair)) - np.repeat(chain, np.diff(chain, append=len(pair)))) & 1 == 1] = 0
            chosen = np.flatnonzero((weight > np.append(np.uint64(0), weight[:-1])) & (weight >= np.append(weight[1:], np.uint64(0))) & (weight > 0))
        else:
            head = np.flatnonzero(np.append(True, ~joins))
            place = np.arange(len(symbol)) - np.repeat(head, np.diff(head, append=len(symbol)))
            chosen = np.flatnonzero(joins & (place[:-1] & 1 == 0))
        names.append(pair[chosen])
        starts.append(at[chosen])
        middles.append(at[chosen + 1])
        ends.append(np.append(at, len(words))[chosen + 2])
        symbol = symbol.copy()
        symbol[chosen] = pair[chosen]
        symbol, at = np.delete(symbol, chosen + 1), np.delete(at, chosen + 1)
    if not names:
        return Symbols(*[np.zeros(0, np.int64)] * 5)
    name, start, middle, end = map(np.concatenate, (names, starts, middles, ends))
    order = np.argsort(name, kind="stable")
    first = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1]))
    example = order[first]
    return Symbols(start[example], middle[example], end[example], start[order], np.append(first, len(order)))


class Stretches:
    """How far two places of the words read alike."""

    def __init__(self, words: np.ndarray) -> None:
        self.steps = [words]
        while len(self.steps) <= STEP_BITS and len(self.steps[-1]) > 1 << len(self.steps) - 1:
            last, half = self.steps[-1], 1 << len(self.steps) - 1
            self.steps.append(mixed(last[:-half] * _A + last[half:]))

    def alike(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, or before them, up to ``most``."""
        out = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        for bits in range(len(self.steps) - 1, -1, -1):
            size, hashes, left = 1 << bits, self.steps[bits], going
            while len(left):
                left = left[out[left] + size <= most[left]]
                shift = -out[left] - size if back else out[left]
                left = left[hashes[a[left] + shift] == hashes[b[left] + shift]]
                out[left] += size
                if bits < len(self.steps) - 1:
                    break
        return out


def _runs_across(symbols: Symbols, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs across or beside the middle of each symbol, cut at the symbol's
    ends: symbol, start, end and period, in blocks."""
    trigram = windows(words, 3)
    group = np.unique(trigram, return_inverse=True)[1] * len(words)
    places = np.sort(group + np.arange(len(group)))
    stretches = Stretches(words)
    anchor = np.concatenate([symbols.middle, symbols.middle - 3])
    symbol = np.tile(np.arange(len(symbols.middle)), 2)
    inside = (anchor >= symbols.start[symbol]) & (anchor + 3 <= symbols.end[symbol])
    anchor, symbol = anchor[inside], symbol[inside]
    low = np.searchsorted(places, group[anchor] + symbols.start[symbol])
    counts = np.searchsorted(places, group[anchor] + symbols.end[symbol] - 3, side="right") - low
    several = counts > 1
    anchor, symbol, low, counts = anchor[several], symbol[several], low[several], counts[several]
    block = np.cumsum(counts) // BLOCK
    for b in np.unique(block):
        mine = np.flatnonzero(block == b)
        item, number = _spread(counts[mine])
        item = mine[item]
        other = places[low[item] + number] - group[anchor[item]]
        item, other = item[other != anchor[item]], other[other != anchor[item]]
        of = symbol[item]
        near, far = np.minimum(anchor[item], other), np.maximum(anchor[item], other)
        start = near - stretches.alike(near, far, near - symbols.start[of], back=True)
        end = far + stretches.alike(near, far, symbols.end[of] - far)
        period = far - near
        long = end - start >= np.maximum(SHORTEST, 2 * period)
        yield of[long], start[long], end[long], period[long]


def periodic_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run that no neighbouring word
    prolongs, in order of start and period.  ``words`` are hashes that differ
    between texts."""
    if len(words) < SHORTEST:
        return (np.zeros(0, np.int64),) * 3
    symbols = pair_grammar(words, text)
    found = []
    for of, start, end, period in _runs_across(symbols, words):
        # A stretch also repeats with multiples of its smallest period.
        order = np.lexsort((period, end, start, of))
        of, start, end, period = of[order], start[order], end[order], period[order]
        new = np.append(True, (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(of)]
        of, start, end, period = of[new], start[new], end[new], period[new]
        item, number = _spread(symbols.first[of + 1] - symbols.first[of])
        shift = symbols.place[symbols.first[of[item]] + number] - symbols.start[of[item]]
        found.append(np.unique(np.stack([period[item], start[item] + shift, -(end[item] + shift)]), axis=1))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    period, start, end = np.unique(np.concatenate(found, axis=1), axis=1) * np.array([[1], [1], [-1]])
    reach = np.maximum.accumulate(end + period * len(words))
    longest = np.append(True, end[1:] + period[1:] * len(words) > reach[:-1])[:len(end)]
    period, start, end = period[longest], start[longest], end[longest]
    order = np.lexsort((period, end, start))
    period, start, end = period[order], start[order], end[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(end)]
    period, start, end = period[smallest], start[smallest], end[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _batch_runs(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of the runs of some texts, and which words they repeat."""
    t = Texts(texts)
    first, text = t.first_word, t.word_text()
    dropped = np.zeros(first[-1] + 1, np.int64)
    words = mixed(t.word_hashes() + text.astype(np.uint64) * _B)
    # A run holds a window of half the shortest length twice.
    again = np.flatnonzero(repeated(windows(words, SHORTEST // 2))[0])
    some = np.zeros(t.count, bool)
    some[text[again]] = True
    place = np.flatnonzero(some[text])
    start, end, period = periodic_runs(words[place], text[place])
    start, end = place[start], place[end - 1] + 1
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    return text[start], start - first[text[start]], end - start, period, np.cumsum(dropped)[:-1] > 0, first


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_repetitions(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every whole text and the ``text`` without their repeats.

    A run is a stretch of words that repeats with a smallest period, holds the
    period twice and 12 words at least, and that no neighbouring word prolongs.
    Runs are listed by start (a word's number, from 0) and period.  Of each
    run the words after its first period go; the rest is joined by single
    spaces.  Null, empty and blank texts have no runs and give an empty text.
    Each row gives one row, repeated ids included.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in sliced(batch.column(1).to_pylist()):
                text, start, length, period, dropped, first = _batch_runs(texts)
                kept = []
                for i, whole in enumerate(texts):
                    words = whole.encode().split()
                    gone = dropped[first[i]:first[i + 1]]
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words))
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"]))
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), runs, pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)

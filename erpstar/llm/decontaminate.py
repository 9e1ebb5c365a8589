"""Finding benchmark passages in documents by q-gram counts and alignment.

A stretch of text that is at most ``e`` edits away from a passage of ``m``
characters shares at least ``m + 1 - q * (e + 1)`` q-grams with it, all on at
most ``e + 1`` neighbouring diagonals.  Shared q-grams are counted in
overlapping bands of diagonals; only bands that reach the bound are aligned.
Case, punctuation and white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import stored, without_ids
from erpstar.llm.texts import CharTable, Texts, sliced, windows

#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.07
Q = 10
#: Shared q-grams that are counted at a time.
COUNTED = 1 << 22
#: Passages are searched for in blocks of about this many characters.
BLOCK_CHARS = 1 << 22
FILTER_BITS = 22

_alnum = CharTable(str.isalnum)


def _normal(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case with single blanks (0) between words,
    and where each text starts.  Every text ends with a blank."""
    t = Texts(texts)
    folded = _alnum(t.chars)
    keep = (folded > 0) | np.append(False, folded[:-1] > 0)
    kept = np.append(0, np.cumsum(keep))
    return folded[keep], kept[np.append(t.start, len(folded))]


@dataclass
class _Passages:
    """Passages of one q-gram length and the index of their q-grams."""

    q: int
    ids: list[int]
    chars: list[np.ndarray]
    edits: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def _index(items: list[tuple[int, str]], edit_share: float) -> list[_Passages]:
    """The passages by q-gram length: a short passage takes shorter q-grams so
    that the bound stays above zero."""
    groups: dict[int, list[tuple[int, np.ndarray, int]]] = {}
    for item, text in items:
        chars = _normal([text])[0][:-1]
        if edits := int(edit_share * len(chars)):
            groups.setdefault(min(Q, len(chars) // (edits + 1)), []).append((item, chars, edits))
    out = []
    for q, members in sorted(groups.items()):
        codes = [windows(c.astype(np.uint64), q) for _, c, _ in members]
        flat = np.concatenate(codes)
        order = np.argsort(flat, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[flat >> np.uint64(64 - FILTER_BITS)] = True
        out.append(_Passages(
            q, [m[0] for m in members], [m[1] for m in members], np.array([m[2] for m in members]), flat[order],
            np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order],
            np.concatenate([np.arange(len(c)) for c in codes])[order], seen))
    return out


def _short_index(items: list[tuple[int, str]], edit_share: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Hashes and ids of the passages too short for an edit, by length with the blank at the end."""
    groups: dict[int, list[tuple[int, int]]] = {}
    for item, text in items:
        chars = _normal([text])[0]
        if len(chars) > 1 and not int(edit_share * (len(chars) - 1)):
            groups.setdefault(len(chars), []).append((int(windows(chars.astype(np.uint64), len(chars))[0]), item))
    return {n: (np.array([h for h, _ in sorted(g)], np.uint64), np.array([i for _, i in sorted(g)])) for n, g in groups.items()}


def _short_leaks(texts: list[str], index: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
    """Text number, passage id and no edits of each short passage found in a text."""
    if not index:
        return
    chars, start = _normal(texts)
    word = np.flatnonzero((chars > 0) & (np.append(0, chars[:-1]) == 0))
    text = np.searchsorted(start, word, side="right") - 1
    for n, (hashes, ids) in index.items():
        inside = word + n <= start[text + 1]
        grams = windows(chars.astype(np.uint64), n)[word[inside]]
        low, high = (np.searchsorted(hashes, grams, side=side) for side in ("left", "right"))
        hit = np.flatnonzero(high > low)
        yield from {(int(t), int(i), 0) for t, a, b in zip(text[inside][hit], low[hit], high[hit]) for i in ids[a:b]}


def fewest_edits(passage: np.ndarray, region: np.ndarray, most: int) -> int:
    """The least edit distance between the passage and any stretch of the
    region, or ``most + 1`` if it is larger than ``most``.

    Characters that match nothing stand around the region, so that a stretch at
    its edge may lack some of the passage's characters.
    """
    padded = np.pad(region.astype(np.int64), most, constant_values=-1)
    band = max(len(padded) - len(passage), 0) + 1
    padded = np.append(padded, np.full(max(len(passage) - len(padded), 0), -1))
    cost, step = np.zeros(band, np.int64), np.arange(band)
    for i, char in enumerate(passage):
        new = cost + (padded[i:i + band] != char)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - step) + step
        if cost.min() > most:
            return most + 1
    return int(cost.min())


def _bands(p: _Passages, at: np.ndarray, low: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bands of diagonals, each with its passage, and the q-grams shared there."""
    entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
    item = p.item[entry]
    diagonal = np.repeat(at, many) - p.place[entry] + max(map(len, p.chars))
    # Bands of 2e + 1 diagonals start every e + 1, so e + 1 neighbours always share one.
    width = p.edits[item] + 1
    band = diagonal // width
    both = diagonal % width < width - 1
    return np.unique(np.append(band, band[both] - 1) * len(p.ids) + np.append(item, item[both]), return_counts=True)


def _leaks(texts: list[str], index: list[_Passages]) -> Iterator[tuple[int, int, int]]:
    """Text number, passage id and edits of each passage found in a text."""
    chars, start = _normal(texts)
    best: dict[tuple[int, int], int] = {}
    for p in index:
        grams = windows(chars.astype(np.uint64), p.q)
        at = np.flatnonzero(p.seen[grams >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(p.codes, grams[at])
        many = np.searchsorted(p.codes, grams[at], side="right") - low
        counted = []
        # Repetitive texts and passages share very many, so they are counted in blocks.
        block = np.cumsum(many) // COUNTED
        for first, last in zip(cuts := np.flatnonzero(np.diff(block, prepend=-1)), np.append(cuts[1:], len(block))):
            counted.append(_bands(p, at[first:last], low[first:last], many[first:last]))
        if not counted:
            continue
        key, of = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
        count = np.bincount(of, np.concatenate([c for _, c in counted]), len(key))
        longest = max(map(len, p.chars))
        item, band = key % len(p.ids), key // len(p.ids)
        lengths = np.array([len(c) for c in p.chars])
        near = np.flatnonzero(count >= lengths[item] + 1 - p.q * (p.edits[item] + 1))
        item, band = item[near], band[near]
        order = np.lexsort((band, item))
        item, band = item[order], band[order]
        # Neighbouring bands of a passage, as repetitive texts have, are aligned together.
        heads = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (band[1:] != band[:-1] + 1))[:len(item)])
        for i, b, b_last in zip(item[heads], band[heads], band[np.append(heads[1:], len(item)) - 1] if len(item) else ()):
            most, passage = int(p.edits[i]), p.chars[i]
            first, last = (int(x) * (most + 1) - longest for x in (b, b_last))
            # The text that holds the middle of a band's region holds all of a match.
            low, high = (int(np.searchsorted(start, max(x + most + len(passage) // 2, 0), side="right")) - 1 for x in (first, last))
            for owner in range(max(low - 1, 0), min(high + 2, len(texts))):
                if best.get((owner, i), most + 1) == 0:
                    continue
                region = chars[max(first - most, start[owner]):max(min(last + 3 * most + 1 + len(passage), start[owner + 1]), 0)]
                if len(region) + most >= len(passage):
                    edits = fewest_edits(passage, region, most)
                    if edits <= most:
                        best[owner, i] = min(edits, best.get((owner, i), edits))
        yield from ((owner, p.ids[i], edits) for (owner, i), edits in best.items())
        best.clear()


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, shortest: int = 1) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` of each benchmark passage in each
    document that holds it whole, up to ``edit_share`` edits a character.

    Whole texts are searched.  Passages too short for a single edit count where
    their words stand whole.  Texts of fewer than ``shortest`` characters are no
    passages; callers that drop documents should set it, as a passage of one word
    is in very many.  Passages without letters and digits, null texts and null ids are left
    out; repeated rows give one row.  The
    benchmark is searched for in blocks of bounded size, one pass over the
    documents for each.
    """
    items = benchmark.where("item_id is not null").where(F.length("text") >= shortest).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")

    def search(block: int) -> DataFrame:
        passages = sorted(map(tuple, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()))
        index, short = _index(passages, edit_share), _short_index(passages, edit_share)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, part in sliced(batch.column(1).to_pylist()):
                    rows = [*_leaks(part, index), *_short_leaks(part, short)]
                    text, item, edits = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 3
                    yield pa.record_batch([batch.column(0).slice(first).take(text), item, edits],
                                          names=["doc_id", "item_id", "edits"])

        return texts.mapInArrow(run, "doc_id long, item_id long, edits long")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, shortest: int = 20) -> DataFrame:
    """The documents that hold no benchmark passage of ``shortest`` characters
    or more; rows with a null id stay."""
    leaks = find_leaks(documents, benchmark, edit_share, shortest)
    return without_ids(documents, stored(leaks.select("doc_id").distinct(), "leaks"))

"""Removal of passages that an earlier document already has.

Level-wise doubling: a run of words can only repeat if its halves do.  Runs of
half the window length are counted over the whole corpus first, and only
windows around those that occur twice are compared at full length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import in_filter, key_filter, stored
from erpstar.llm.texts import Texts, sliced, windows

WINDOW = 13
#: Half-length runs with more than this share of all occurrences are common.
#: There are at most as many of them as the share divides one by.
COMMON_SHARE = 1e-4


@dataclass
class _Windows:
    """Windows of some texts: their text, first word in it, their own hash and
    that of the half-length run that stands for them."""

    text: np.ndarray
    place: np.ndarray
    full: np.ndarray
    half: np.ndarray


def _windows(t: Texts, window: int) -> _Windows:
    """All windows of the texts.

    Of the half-length runs inside a window the one with the least hash stands
    for it.  Equal windows choose equal runs, and neighbours mostly share theirs.
    """
    words, text = t.word_hashes(), t.word_text()
    full, halves = windows(words, window), windows(words, (window + 1) // 2)
    least = halves[:len(full)].copy()
    for i in range(1, window // 2 + 1):
        np.minimum(least, halves[i:i + len(full)], out=least)
    start = np.flatnonzero(text[window - 1:] == text[:len(full)]) if len(full) else np.zeros(0, np.int64)
    return _Windows(text[start], start - t.first_word[text[start]], full[start], least[start])


def _mapped(documents: DataFrame, window: int, schema: str,
            rows: Callable[[np.ndarray, np.ndarray, _Windows], list]) -> DataFrame:
    """The columns that ``rows`` makes of each slice's ids, text marks and windows."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, texts in sliced(batch.column(2).to_pylist()):
                here = slice(first, first + len(texts))
                columns = rows(ids[here], marks[here], _windows(Texts(texts), window))
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    return (documents.where("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("long"), _text_mark(F.col("text")), "text").mapInArrow(run, schema))


def _text_mark(text: Column) -> Column:
    """High bits that tell apart the texts of rows with the same id."""
    return F.shiftleft(F.xxhash64(text), 40)


def _member(values: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the keys, and where."""
    spot = np.minimum(np.searchsorted(sorted_keys, values), max(len(sorted_keys) - 1, 0))
    return (sorted_keys[spot] == values if len(sorted_keys) else np.zeros(len(values), bool)), spot


def _repeats(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and ``mark`` of every window whose words also start in a
    document with a smaller id.  A mark holds the text's mark and the window's
    first word."""
    def runs(_ids: np.ndarray, _marks: np.ndarray, w: _Windows) -> list:
        # Neighbouring windows with the same run count once.
        new = np.append(True, (w.half[1:] != w.half[:-1]) | (w.text[1:] != w.text[:-1]))[:len(w.half)]
        return [w.half[new].view(np.int64)]

    counts = stored(_mapped(documents, window, "half long", runs).groupBy("half").count()
                    .where("count > 1"), "passages")
    total = counts.agg(F.sum("count")).first()[0] or 0
    twice = key_filter(counts, "half")
    common = np.sort(counts.where(F.col("count") > total * COMMON_SHARE).select("half").toArrow()["half"]
                     .to_numpy().view(np.uint64))

    # The first document of the most common windows, by minima alone.
    def often(ids: np.ndarray, _marks: np.ndarray, w: _Windows) -> list:
        there = _member(w.half, common)[0]
        return [w.full[there].view(np.int64), ids[w.text[there]]]

    firsts = (_mapped(documents, window, "full long, doc_id long", often).groupBy("full")
              .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
              .where(F.col("n") > total * COMMON_SHARE).orderBy("full").toArrow()) if len(common) else None
    known = firsts["full"].to_numpy() if firsts else np.zeros(0, np.int64)
    first_doc = firsts["doc_id"].to_numpy() if firsts else known

    # Those are settled on the spot; other candidates meet by their words.
    def candidates(ids: np.ndarray, marks: np.ndarray, w: _Windows) -> list:
        full, owner = w.full.view(np.int64), ids[w.text]
        settled, spot = _member(full, known)
        later = settled.copy()
        later[settled] = owner[settled] > first_doc[spot[settled]]
        keep = later | (~settled & in_filter(twice, w.half))
        # A settled window needs no partner: its shard only spreads the rows.
        return [full[keep], owner[keep], (marks[w.text] | w.place)[keep], settled[keep]]

    def later_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            full, owner = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            start = np.append(full[0] != last, full[1:] != full[:-1])
            firsts = np.append(first or 0, owner[start])[np.cumsum(start)]
            last, first = full[-1], firsts[-1]
            keep = pa.array((owner > firsts) | batch.column(3).to_numpy(zero_copy_only=False))
            yield pa.record_batch([batch.column(1), batch.column(2)], names=["doc_id", "mark"]).filter(keep)

    found = _mapped(documents, window, "full long, doc_id long, mark long, settled boolean", candidates)
    shard = F.when(F.col("settled"), F.xxhash64("doc_id", "mark")).otherwise(F.col("full"))
    return (found.withColumn("full", shard).repartition("full").sortWithinPartitions("full", "doc_id")
            .mapInArrow(later_ones, "doc_id long, mark long"))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window of ``window`` words whose words also
    start in a document with a smaller ``doc_id``.

    Windows are judged on the given texts, not on what is left of them.
    Returns ``doc_id``, ``text`` (the words kept, joined by one space),
    ``n_words`` and ``n_removed`` for every row.  Null texts have no words.
    Rows with the same id do not remove each other's words; those with a null
    id neither lose words nor take any.
    """
    marks = _repeats(documents, window).groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    given = documents.select(F.col("doc_id").cast("long").alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            found = batch.column(3)
            for row, (own, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                if found[row].is_valid:
                    mark = found[row].values.to_numpy()
                    start = mark[mark >> 40 == own >> 40] & ((1 << 40) - 1)
                    edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(
                        start + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                                   pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return (given.join(marks, given["id"] == marks["doc_id"], "left")
            .select("id", F.coalesce(_text_mark(F.col("text")), F.lit(0)).alias("own"), "text", "marks")
            .mapInArrow(run, "doc_id long, text string, n_words long, n_removed long"))

"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent letter n-grams in order.  A document
goes to the language whose profile its own most frequent n-grams are least out
of place in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpstar.llm.texts import CharTable, Texts, sliced

#: Ranks that a profile and a document's own list hold.
RANKS = 300
UNKNOWN = "und"
#: Bits of a character in an n-gram's code.  All letters of Unicode are below U+40000.
CHAR_BITS = 18
CODE_BITS = 3 * CHAR_BITS + 2
#: Texts counted at once: their number goes into the bits above the code.
TEXTS = 1 << (63 - CODE_BITS)


_letters = CharTable(str.isalpha)


def _gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, code and count of each distinct run of one to three characters
    in each text, in order.  Words are padded with a blank on either side.

    A code holds three characters and, so that a blank differs from no
    character, the run's length.
    """
    t = Texts(texts)
    folded = _letters(t.chars).astype(np.int64) & ((1 << CHAR_BITS) - 1)
    text = np.repeat(np.arange(t.count) << CODE_BITS, np.diff(t.start, append=len(folded)))
    before, after = np.append(0, folded[:-1]), np.append(folded[1:], 0)
    letter = folded > 0
    pair = before << CHAR_BITS | folded | text | 1 << 3 * CHAR_BITS
    triple = before << 2 * CHAR_BITS | folded << CHAR_BITS | after | text | 2 << 3 * CHAR_BITS
    keys = np.sort(np.concatenate([(folded | text)[letter], pair[letter | (before > 0)], triple[letter]]))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> CODE_BITS, keys[first] & ((1 << CODE_BITS) - 1), np.diff(first, append=len(keys))


def learn_profiles(documents: DataFrame, ranks: int = RANKS) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each value of ``lang``, most frequent
    first, counted over all rows with a text and a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, texts in sliced(batch.column(1).to_pylist(), TEXTS):
                here = langs[first:first + len(texts)]
                names = sorted(set(here))
                joined = [" ".join(t for t, name in zip(texts, here) if name == lang) for lang in names]
                owner, code, count = _gram_counts(joined)
                yield pa.record_batch([pa.array(names).take(pa.array(owner)), pa.array(code), pa.array(count)],
                                      names=["lang", "code", "count"])

    counts = (documents.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(run, "lang string, code long, count long").groupBy("lang", "code").agg(F.sum("count").alias("count")))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "code")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
    profiles: dict[str, list] = {}
    for row in sorted(best.select("lang", "rank", "code").collect()):
        profiles.setdefault(row.lang, []).append(row.code)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray], ranks: int = RANKS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, reading only ``text``.

    ``lang_pred`` is ``und`` for a null text, a text without a letter, or if
    there is no profile; of equally near languages the first by name is taken.
    ``score`` is how far the nearest profile is from the worst possible
    distance, from 0 to 1.  Given columns of the two names are replaced.
    """
    given = documents.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema)
    columns = given.columns
    at = columns.index("text")
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    rank = np.full((len(langs), len(known) + 1), -1, np.int64)
    for row, lang in zip(rank, langs):
        row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(texts: list[str]) -> tuple[list[str], np.ndarray]:
        owner, code, count = _gram_counts(texts)
        order = np.lexsort((-count, owner))
        owner, code = owner[order], code[order]
        start = np.searchsorted(owner, np.arange(len(texts)))
        place = np.arange(len(owner)) - start[owner]
        top = place < ranks
        owner, code, place = owner[top], code[top], place[top]
        spot = np.searchsorted(known, code)
        spot[known[np.minimum(spot, len(known) - 1)] != code] = len(known)
        distance = np.empty((len(langs), len(texts)))
        for i, row in enumerate(rank):
            there = row[spot]
            distance[i] = np.bincount(owner, np.where(there < 0, ranks, np.abs(there - place)), len(texts))
        grams = np.bincount(owner, minlength=len(texts))
        best = distance.argmin(axis=0)
        score = np.where(grams > 0, 1 - distance.min(axis=0) / np.maximum(grams * ranks, 1), 0.0)
        return [langs[b] if n else UNKNOWN for b, n in zip(best, grams)], score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in sliced(batch.column(at).to_pylist(), TEXTS):
                lang, score = nearest(texts) if langs else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.record_batch([*batch.slice(first, len(texts)).columns, pa.array(lang, pa.string()), pa.array(score)],
                                      names=[*columns, "lang_pred", "score"])

    return given.mapInArrow(run, f"{schema}, lang_pred string, score double")

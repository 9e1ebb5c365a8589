"""Quality rules: counts of a text, and a classifier trained on labelled rows.

The classifier is a logistic regression on hashed word and character n-grams,
calibrated on labelled rows that it was not fitted on.  Toxic texts are told by
word beginnings that labelled toxic texts have and others hardly ever do; a few
words in a long text carry no weight in the classifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.llm.texts import Texts, mixed, repeated, sliced, windows

WORD_GRAMS, CHAR_GRAMS = (1, 2), (3, 4)
FAMILY_BITS = 16
SIZE = (len(WORD_GRAMS) + len(CHAR_GRAMS)) << FAMILY_BITS
SYMBOLS = "#*$%&|<>"

#: The classifier is fitted on at most so many labelled rows, taken in the
#: order of a hash of their ids.
TRAIN_ROWS = 4000
EPOCHS = 8
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts less likely to be good than this are rejected.
KEEP_FROM = 0.5
#: Texts at least this likely to be toxic are rejected.
TOXIC_FROM = 0.5
#: Lengths of the word beginnings, and the bits of their hashes.
BEGINNINGS, BEGINNING_BITS = (3, 4, 5, 6), 22
#: A beginning marks toxic texts if so many have it, and so many for each other text with it.
MARKED_TEXTS, MARKED_RATIO = 4, 3


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams, and the calibration of their sum."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


@dataclass(frozen=True)
class ToxicModel:
    """Hashed word beginnings that mark toxic texts, and the calibration of
    the logarithm of how many a text has."""

    marks: np.ndarray
    slope: float
    shift: float


def _beginnings(t: Texts, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different word beginnings of each text, of those ``among`` allows, and the text of each."""
    chars = (t.chars + ((t.chars - np.uint32(65)) < 26) * np.uint32(32)).astype(np.uint64)
    size, owner, found = t.word_end - t.word_start, t.word_text(), [np.zeros(0, np.int64)]
    for n in BEGINNINGS:
        long = size >= n
        feature = (windows(chars, n)[t.word_start[long]] >> np.uint64(64 - BEGINNING_BITS)).astype(np.int64)
        allowed = slice(None) if among is None else among[feature]
        found.append((owner[long].astype(np.int64) << BEGINNING_BITS | feature)[allowed])
    key = np.unique(np.concatenate(found))
    return key & ((1 << BEGINNING_BITS) - 1), key >> BEGINNING_BITS


def _grams(t: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram family the hashed features and the text of each."""
    words, chars = t.word_hashes(), np.where(t.space, np.uint32(32), t.chars).astype(np.uint64)
    char_text = np.repeat(np.arange(t.count), np.diff(t.start, append=len(t.chars)))
    families = [(words, t.word_text(), n) for n in WORD_GRAMS] + [(chars, char_text, n) for n in CHAR_GRAMS]
    for family, (items, text, n) in enumerate(families):
        hashes = windows(items, n)
        inside = text[n - 1:] == text[:len(hashes)] if len(hashes) else np.zeros(0, bool)
        feature = (hashes[inside] >> np.uint64(64 - FAMILY_BITS)).astype(np.int64)
        yield feature + (family << FAMILY_BITS), text[:len(hashes)][inside]


def base_counts(t: Texts) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters in words, symbols, repeated
    lines, and words inside three-word windows that occur twice or more."""
    text = t.word_text()
    lengths = np.bincount(text, t.word_end - t.word_start, t.count).astype(np.int64)
    symbol = np.isin(t.chars, np.frombuffer(SYMBOLS.encode("utf-32-le"), np.uint32))
    line = t.line_starts()
    has_word = np.diff(np.searchsorted(t.word_start, np.append(line, len(t.chars)))) > 0
    line, line_text = line[has_word], (np.searchsorted(t.start, line, side="right") - 1)[has_word]
    salt = mixed(np.arange(t.count).astype(np.uint64) + np.uint64(1))
    lines = t.line_hashes(t.line_starts())[has_word] ^ salt[line_text]
    _, again = repeated(lines)
    three = windows(t.word_hashes(), 3)
    inside = text[2:] == text[:len(three)] if len(three) else np.zeros(0, bool)
    twice = np.zeros(len(text), bool)
    starts = np.flatnonzero(inside)
    twice[starts] = repeated(three[starts] ^ salt[text[starts]])[0]
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return {"n_words": t.words, "word_chars": lengths,
            "n_symbols": np.add.reduceat(symbol, t.start, dtype=np.int64),
            "n_dup_lines": t.per_text(again, line_text), "n_repeat_words": t.per_text(covered, text)}


def _training_rows(documents: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """``held``, ``label`` and the sparse features (``indices``, ``shares``) of the labelled sample."""
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             .select(F.col("doc_id").alias("labelled"), "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in sliced(batch.column(1).to_pylist()):
                features: list[list[np.ndarray]] = [[] for _ in texts]
                shares: list[list[np.ndarray]] = [[] for _ in texts]
                for feature, text in _grams(Texts(texts)):
                    key, count = np.unique(text * SIZE + feature, return_counts=True)
                    of = key // SIZE
                    share = count / np.bincount(of, count, len(texts))[of]
                    cuts = np.searchsorted(of, np.arange(1, len(texts)))
                    for i, (f, s) in enumerate(zip(np.split(key % SIZE, cuts), np.split(share, cuts))):
                        features[i].append(f)
                        shares[i].append(s)
                rest = batch.slice(first, len(texts))
                yield pa.record_batch(
                    [rest.column(0), rest.column(2),
                     pa.array([np.concatenate(f).astype(np.int32) for f in features], pa.list_(pa.int32())),
                     pa.array([np.concatenate(s).astype(np.float32) for s in shares], pa.list_(pa.float32()))],
                    names=["held", "label", "indices", "shares"])

    found = documents.join(F.broadcast(known), documents["doc_id"] == known["labelled"]).where("text is not null")
    held = F.pmod(F.xxhash64(F.lit("fold"), "labelled"), F.lit(5)) == 0
    return found.select(held.alias("held"), "text", "label").mapInArrow(
        run, "held boolean, label double, indices array<int>, shares array<float>").toArrow()


def _fitted(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by adaptive gradient
    steps over the rows in shuffled order."""
    weights, squares = np.zeros(SIZE, np.float32), np.full(SIZE, 1e-8, np.float32)
    intercept, order = 0.0, np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for i in order.permutation(len(labels)):
            at, share = features[i]
            error = 1 / (1 + np.exp(-(weights[at] @ share + intercept))) - labels[i]
            step = np.float32(error) * share
            squares[at] += step * step
            weights[at] -= step / np.sqrt(squares[at])
            intercept -= 0.1 * error / (1 + epoch)
    return weights, float(intercept)


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log odds: Newton steps with
    labels drawn in a little, so that separable rows give finite odds."""
    good = labels.sum()
    aim = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.column_stack([margins / (spread := margins.std() + 1e-9), np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - aim) + 1e-3 * w), -3, 3)
    return float(w[0] / spread), float(w[1])


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit and calibrate the classifier on labelled rows of ``documents``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); a document
    labelled both ways counts as bad.  At most ``rows`` labelled documents are
    used; a fifth of them only calibrate.  None if either part lacks good or
    bad rows.
    """
    sample = _training_rows(documents, labels, rows).combine_chunks()
    held, label = sample["held"].to_numpy(), sample["label"].to_numpy()
    if len(set(zip(held, label))) < 4:
        return None
    indices, shares = sample["indices"].combine_chunks(), sample["shares"].combine_chunks()
    starts, at, share = indices.offsets.to_numpy(), indices.values.to_numpy(), shares.values.to_numpy()
    features = [(at[a:b], share[a:b]) for a, b in zip(starts, starts[1:])]
    weights, intercept = _fitted([features[i] for i in np.flatnonzero(~held)], label[~held])
    margins = np.array([weights[at] @ share + intercept for at, share in (features[i] for i in np.flatnonzero(held))])
    return QualityModel(weights, intercept, *_calibrated(margins, label[held]))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicModel | None:
    """Learn what marks toxic texts from labelled rows of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); a document labelled both
    ways counts as toxic.  At most ``rows`` labelled documents are used; a fifth of
    them only calibrate.  None without such labels or if either part lacks toxic
    or other rows.
    """
    if "toxic" not in labels.columns:
        return None
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             .select(F.col("doc_id").alias("labelled"), "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in sliced(batch.column(2).to_pylist()):
                feature, text = _beginnings(Texts(texts))
                cuts = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch([*batch.slice(first, len(texts)).columns[:2],
                                       pa.ListArray.from_arrays(pa.array(cuts), pa.array(feature.astype(np.int32)))],
                                      names=["held", "label", "features"])

    held = F.pmod(F.xxhash64(F.lit("fold"), "labelled"), F.lit(5)) == 0
    sample = (documents.join(F.broadcast(known), documents["doc_id"] == known["labelled"]).where("text is not null")
              .select(held.alias("held"), "label", "text")
              .mapInArrow(run, "held boolean, label double, features array<int>").toArrow().combine_chunks())
    held, label = sample["held"].to_numpy(), sample["label"].to_numpy()
    if len(set(zip(held, label))) < 4:
        return None
    lists = sample["features"].combine_chunks()
    feature, text = lists.flatten().to_numpy(), np.repeat(np.arange(len(label)), np.diff(lists.offsets.to_numpy()))
    toxic, other = (np.bincount(feature[(~held & (label == side))[text]], minlength=1 << BEGINNING_BITS) for side in (1, 0))
    marked = (toxic >= MARKED_TEXTS) & (toxic >= MARKED_RATIO * other)
    count = np.bincount(text[marked[feature]], minlength=len(label))
    return ToxicModel(np.flatnonzero(marked), *_calibrated(np.log1p(count[held]), label[held]))


def quality_verdicts(documents: DataFrame, model: QualityModel | None, toxicity: ToxicModel | None = None,
                     keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every document; all given columns come back with the counts,
    ``base_failed``, ``quality``, ``toxic`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half of the
    words in repeated three-word windows.  ``quality`` is the calibrated
    probability of a good text and ``toxic`` that of a toxic one, each null
    without its model.  ``kept`` is false where ``base_failed`` holds, ``quality``
    is under ``keep_from`` or ``toxic`` is 0.5 or more.  Null texts count as empty.  Given columns with the name of a new one are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    given = documents.drop(*new, "base_failed", "quality", "toxic", "kept")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema)
    columns = given.columns
    at = columns.index("text")

    def quality(t: Texts) -> np.ndarray:
        total = np.full(t.count, model.intercept)
        for feature, text in _grams(t):
            sums = np.bincount(text, model.weights[feature], t.count)
            total += sums / np.maximum(np.bincount(text, minlength=t.count), 1)
        return 1 / (1 + np.exp(-(model.slope * total + model.shift)))

    def toxic(t: Texts, marked: np.ndarray) -> np.ndarray:
        count = np.bincount(_beginnings(t, marked)[1], minlength=t.count)
        return 1 / (1 + np.exp(-(toxicity.slope * np.log1p(count) + toxicity.shift)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << BEGINNING_BITS, bool)
        if toxicity is not None:
            marked[toxicity.marks] = True
        for batch in batches:
            for first, texts in sliced(batch.column(at).to_pylist()):
                t = Texts(texts)
                counts = base_counts(t)
                failed = ((counts["n_words"] < MIN_WORDS)
                          | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
                good = None if model is None else quality(t)
                bad = None if toxicity is None else toxic(t, marked)
                kept = ~failed if good is None else ~failed & (good >= keep_from)
                kept = kept if bad is None else kept & (bad < TOXIC_FROM)
                yield pa.record_batch(
                    [*batch.slice(first, len(texts)).columns, *(pa.array(counts[c], pa.int64()) for c in new),
                     pa.array(failed), pa.nulls(len(texts), pa.float64()) if good is None else pa.array(good),
                     pa.nulls(len(texts), pa.float64()) if bad is None else pa.array(bad), pa.array(kept)],
                    names=[*columns, *new, "base_failed", "quality", "toxic", "kept"])

    return given.mapInArrow(run, schema + "".join(f", {c} long" for c in new)
                            + ", base_failed boolean, quality double, toxic double, kept boolean")

"""Scoring texts with a Katz back-off bigram model.

P(w|h) is a discounted relative count where the pair was seen, else the
word's own probability times the back-off weight of ``h``.  Discounts are
Good-Turing estimates; a weight is exactly what makes the probabilities
after ``h`` add up to one.  Words never seen in training share one further word.

Most pairs of a corpus occur once.  A small filter of the pairs that occur again
tells them apart while texts are read, so single pairs are counted once and
never shuffled again.  The most used words and pairs are looked up in place, the
others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import discard, in_filter, key_filter, stored
from erpstar.llm.texts import Texts, mixed, sliced

#: Counts above this are not discounted.
DISCOUNTED = 5
#: Stands for the end of a text, and as a history for its start.
EDGE = 1
#: Words and pairs that are looked up in place: at most half as many as the table has slots.
WORD_SLOT_BITS, PAIR_SLOT_BITS = 19, 21
#: Counted items that a task gathers before it adds them up.
GATHERED = 1 << 21
#: Pairs are joined to texts in so many parts, so that the shuffle of only one is on disk.
PARTS = 4
#: What is found in the texts: sums of a text, or pairs and words that are to be joined.
FOUND = pa.schema([(name, pa.int64()) for name in ("mark", "doc_id", "n_tokens")]
                  + [(name, pa.float64()) for name in ("known", "base", "score")]
                  + [(name, pa.int64()) for name in ("pair", "word", "history")]
                  + [(name, pa.bool_()) for name in ("seen", "next_seen")])


def _sequence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts with an edge before, between and after them,
    and the text of each but the first.  Keys of words are odd, keys of pairs even."""
    t = Texts(texts, fold_case=True)
    words = np.append(np.insert(t.word_hashes(), t.first_word[:-1], EDGE), np.uint64(EDGE))
    return words | np.uint64(1), np.repeat(np.arange(t.count), t.words + 1)


def _pair_keys(words: np.ndarray) -> np.ndarray:
    """Keys of all words but the first, each with the word before it."""
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) & ~np.uint64(1)


def _gathered(texts: DataFrame, read: Callable[[np.ndarray], list[np.ndarray]],
              added: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """Rows that ``added`` makes of the arrays that ``read`` finds in many word sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def together() -> list[np.ndarray]:
            arrays = [np.concatenate(a) for a in zip(*held)]
            held.clear()
            return arrays

        for batch in batches:
            for _, part in sliced(batch.column(0).to_pylist()):
                held.append(read(_sequence(part)[0]))
                if sum(len(arrays[0]) for arrays in held) > GATHERED:
                    yield added(*together())
        if held:
            yield added(*together())

    return texts.select("text").mapInArrow(run, schema)


def _counted(documents: DataFrame) -> DataFrame:
    """``key`` and ``count`` of all words and pairs."""
    def added(keys: np.ndarray) -> pa.RecordBatch:
        keys, count = np.unique(keys, return_counts=True)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(count)], names=["key", "count"])

    return (_gathered(documents, lambda words: [np.append(words[1:], _pair_keys(words))], added, "key long, count long")
            .groupBy("key").agg(F.sum("count").alias("count")))


def _discounts(counts: DataFrame, tokens: int) -> list[float]:
    """What remains of a count of 0 to ``DISCOUNTED``, as a share of it.
    ``counts`` add up to ``tokens``.

    Good-Turing estimates; where the counts of counts are too few or too uneven
    for them, half an occurrence is taken off instead.
    """
    seen = (counts.where(F.col("count") > 1).groupBy(F.least("count", F.lit(DISCOUNTED + 2)).alias("seen"))
            .agg(F.count("*").alias("n"), F.sum("count").alias("total")).collect())
    of = {r.seen: r.n for r in seen} | {1: tokens - sum(r.total for r in seen)}
    last = (DISCOUNTED + 1) * of.get(DISCOUNTED + 1, 0) / max(of.get(1, 0), 1)
    out = [0.0] * (DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * of.get(r + 1, 0) / (r * max(of.get(r, 0), 1)) - last) / (1 - last) if last < 1 else 0.0
        out[r] = share if 0 < share < 1 else (r - 0.5) / r
    return out


def _kept(count: Column, discounts: list[float]) -> Column:
    """The discounted count."""
    share = F.element_at(F.array(*map(F.lit, discounts)), (F.least(count, F.lit(DISCOUNTED)) + 1).cast("int"))
    return count * F.when(count > DISCOUNTED, F.lit(1.0)).otherwise(share)


def _lookup(terms: DataFrame, names: list[str], slot_bits: int) -> tuple[np.ndarray, DataFrame]:
    """A table of fixed size with the columns ``names`` of the most used terms,
    found by the first bits of their ``key``, and all other terms."""
    slots, shift = 1 << slot_bits, np.uint64(64 - slot_bits)
    level = F.floor(8 * F.log2("count"))
    ranks = terms.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = [r.level for r, n in zip(ranks, np.cumsum([r["count"] for r in ranks])) if n <= slots // 2]
    often = level >= (fitting[-1] if fitting else 1 << 30)
    head = terms.where(often).select("key", "count", *names).toArrow().sort_by([("count", "ascending"), ("key", "ascending")])
    keys = head["key"].to_numpy().view(np.uint64)
    spot = np.zeros(slots, np.int32)
    spot[keys >> shift] = np.arange(len(keys))
    placed = np.unique(spot[keys >> shift])
    table = np.zeros(slots, [("key", "u8"), *((name, "f8") for name in names)])
    for name in names:
        table[name][keys[placed] >> shift] = head[name].to_numpy()[placed]
    table["key"][keys[placed] >> shift] = keys[placed]
    displaced = terms.sparkSession.createDataFrame(head.take(np.delete(np.arange(len(keys)), placed)).drop_columns("count"))
    return table, terms.where(~often).select("key", *names).union(displaced)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's row for each key, and whether it is the key's own."""
    rows = table[keys >> np.uint64(65 - len(table).bit_length())]
    return rows, rows["key"] == keys


@dataclass
class KatzModel:
    """``words`` has a row for each training word: its ``key`` and ``count``, and as
    log10 its ``base`` and ``own`` probability over those of an unknown word, the
    weight ``back`` of backing off after it, and the count ``of`` all that follows it.
    ``pairs`` has ``key`` and ``count``; ``discounts`` are those of the pairs' counts."""

    words: DataFrame
    pairs: DataFrame
    tokens: int
    base_unknown: float
    unknown: float
    discounts: list[float]


def _followers(documents: DataFrame, words: DataFrame, pairs: DataFrame, discounts: list[float]) -> DataFrame:
    """What the different pairs after each ``history`` add up to: their discounted
    counts, ``kept``, and their words' own probabilities, ``own_seen``.

    ``words`` has ``key``, ``count`` and ``own``, ``pairs`` the pairs counted more than once.
    """
    once = words.where("count = 1").select("own").first()
    own_once = once.own if once else 0.0
    table, other_words = _lookup(words.where("count > 1"), ["own"], WORD_SLOT_BITS)
    shared = documents.sparkSession.sparkContext.broadcast((table, key_filter(other_words.select("key").union(pairs.select("key")), "key")))

    def read(sequence: np.ndarray) -> list[np.ndarray]:
        table, others = shared.value
        rows, hit = _found(table, sequence[1:])
        unsure = ~hit & in_filter(others, sequence[1:])
        own = np.where(hit, rows["own"], np.where(unsure, np.nan, own_once))
        again = unsure | in_filter(others, _pair_keys(sequence))
        # Pairs that occur once need no word: their history takes the sum.
        return [sequence[:-1], np.where(again, sequence[1:], np.uint64(0)), own]

    def added(history: np.ndarray, word: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        # Rows with the same word lie side by side: they share most of their bytes, so the shuffle packs them well.
        order = np.argsort(mixed(word) & ~np.uint64(0xFFFFFFFF) | mixed(history) >> np.uint64(32))
        history, word, own = history[order], word[order], own[order]
        first = np.flatnonzero(np.append(True, (history[1:] != history[:-1]) | (word[1:] != word[:-1])))
        total = np.add.reduceat(own, first)
        return pa.record_batch([pa.array(history[first].view(np.int64)), pa.array(word[first].view(np.int64)),
                                pa.array(np.diff(first, append=len(history))), pa.array(total, mask=np.isnan(total))],
                               names=["history", "word", "count", "own"])

    single = F.col("word") == 0
    sums = stored(_gathered(documents, read, added, "history long, word long, count long, own double")
                  .groupBy("history", "word").agg(F.sum("count").alias("count"), F.sum("own").alias("own"))
                  .select("history", "word", F.when(single, F.col("count") * discounts[1]).otherwise(_kept(F.col("count"), discounts)).alias("kept"),
                          F.when(single, F.col("own")).otherwise(F.col("own") / F.col("count")).alias("own")), "katz")
    shared.destroy()
    rare = sums.where("own is null").drop("own").join(words.select(F.col("key").alias("word"), "own"), "word")
    out = stored(sums.where("own is not null").select("history", "kept", "own").union(rare.select("history", "kept", "own"))
                 .groupBy("history").agg(F.sum("kept").alias("kept"), F.sum("own").alias("own_seen")), "katz")
    discard(sums)
    return out


def train_katz(documents: DataFrame) -> KatzModel:
    """Count all words and pairs of ``documents`` (null texts count as empty)
    and work out the model's probabilities and weights."""
    counts = stored(_counted(documents), "katz")
    is_word = F.col("key").bitwiseAND(1) == 1
    words, pairs = stored(counts.where(is_word), "katz"), counts.where(~is_word)
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, spread = total.n, total.n + 0.5 * (total.v + 1)
    discounts = _discounts(words, tokens)
    left = 1 - (words.agg(F.sum(_kept(F.col("count"), discounts))).first()[0] or 0.0) / max(tokens, 1)
    unknown = max(left, 0.5 / (tokens + 1))
    probability = _kept(F.col("count"), discounts) * ((1 - unknown) / (1 - left) / max(tokens, 1) if left < 1 else 1.0)
    counted, words = words, words.withColumn("own", probability)

    of_pairs = _discounts(pairs, tokens)
    seen = _followers(documents, words, pairs.where("count > 1"), of_pairs)
    # At least half an occurrence is left for words not seen after a history.
    of = F.greatest(F.col("count").cast("double"), F.col("kept") + 0.5)
    base_unknown, log_unknown = float(np.log10(0.5 / spread)), float(np.log10(unknown))
    rated = stored(words.join(seen, F.col("key") == F.col("history"), "left").select(
        "key", "count", (F.log10((F.col("count") + 0.5) / spread) - base_unknown).alias("base"),
        (F.log10("own") - log_unknown).alias("own"),
        F.coalesce(F.log10((1 - F.col("kept") / of) / F.greatest(1 - F.col("own_seen"), F.lit(1e-12))), F.lit(0.0)).alias("back"),
        F.log10(of).alias("of")), "katz")
    discard(seen, counted)
    return KatzModel(rated, pairs, tokens, base_unknown, log_unknown, of_pairs)


def _near_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Written out, the pairs that occur more than once in training or may be in ``texts``."""
    def added(keys: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.unique(keys).view(np.int64))], names=["key"])

    there = texts.sparkSession.sparkContext.broadcast(
        key_filter(_gathered(texts, lambda words: [_pair_keys(words)], added, "key long"), "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            near = (b.column(1).to_numpy() > 1) | in_filter(there.value, b.column(0).to_numpy().view(np.uint64))
            yield b.filter(pa.array(near))

    out = stored(pairs.select("key", "count").mapInArrow(run, "key long, count long"), "katz")
    there.destroy()
    return out


def score_texts(documents: DataFrame, model: KatzModel, learnt: Column | None = None) -> DataFrame:
    """The log10 probability of every text under the model.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``,
    ``base_score`` (single words, half an occurrence added to each count) and
    ``score`` for every row.  Null texts count as empty; repeated rows stay.
    ``learnt`` may tell which rows the model was trained on.  It changes no
    result, but spares looking for pairs that must be in the model.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("mark"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.lit(False) if learnt is None else learnt, F.lit(False)).alias("learnt"), "text")
    pairs = (_near_pairs(texts.where("not learnt"), model.pairs)
             .withColumn("kept", F.log10(_kept(F.col("count"), model.discounts))))
    unknown, base_unknown, once = model.unknown, model.base_unknown, float(np.log10(model.discounts[1]))
    word_table, other_words = _lookup(model.words, ["base", "own", "back", "of"], WORD_SLOT_BITS)
    pair_table, other_pairs = _lookup(pairs, ["kept"], PAIR_SLOT_BITS)
    shared = documents.sparkSession.sparkContext.broadcast((word_table, pair_table, key_filter(other_words.select("key").union(other_pairs.select("key")), "key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table, pair_table, others = shared.value
        for batch in batches:
            learnt = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, part in sliced(batch.column(3).to_pylist()):
                words, text = _sequence(part)
                known = learnt[first + text]
                rows, hit = _found(word_table, words)
                base, own, back, of = (np.where(hit, rows[name], 0.0) for name in ("base", "own", "back", "of"))
                keys = _pair_keys(words)
                pair, paired = _found(pair_table, keys)
                seen = paired | known
                backed_off = unknown + own[1:] + back[:-1]
                score = np.where(seen, np.where(paired, pair["kept"], once) - of[:-1], backed_off)

                def found(where: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
                    columns["mark"] = batch.column(0).take(pa.array(first + where))
                    filled = [columns.get(f.name, pa.nulls(len(where), f.type)) for f in FOUND]
                    return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in filled], schema=FOUND)

                def summed(values: np.ndarray) -> np.ndarray:
                    return np.bincount(text, values, len(part))

                yield found(np.arange(len(part)), doc_id=batch.column(1).slice(first, len(part)), n_tokens=np.bincount(text, minlength=len(part)), known=summed(hit[1:]),
                            base=summed(base[1:] + base_unknown), score=summed(score))
                # What a match adds besides the pair's count, and the words that it still needs.
                at = np.flatnonzero(~paired & in_filter(others, keys))
                needed = ~hit & in_filter(others, words)
                signed = words.view(np.int64)
                yield found(text[at], pair=keys[at].view(np.int64), score=np.where(known, -once, -backed_off - of[:-1])[at],
                            word=pa.array(signed[1:][at], mask=(known | ~needed[1:])[at]),
                            history=pa.array(signed[:-1][at], mask=(known | ~needed[:-1])[at]))
                # A word's own pair and the next one are in the same text, but for the edge between texts.
                at, inner = np.flatnonzero(needed[1:]), words[1:] != EDGE
                yield found(text[at], word=signed[1:][at], seen=pa.array(seen[at]),
                            next_seen=pa.array(np.append(seen[1:], False)[at], mask=~inner[at]))
                at = np.flatnonzero(needed[:-1] & (words[:-1] == EDGE))
                yield found(text[at], word=signed[:-1][at], next_seen=pa.array(seen[at]))

    found = stored(texts.mapInArrow(run, "mark long, doc_id long, n_tokens long, known double, base double, score double, "
                                         "pair long, word long, history long, seen boolean, next_seen boolean"), "katz")
    shared.destroy()

    def joined(part: int) -> DataFrame:
        asked, pairs = (rows.where(F.pmod(F.shiftright("pair", 1), F.lit(PARTS)) == part)
                        for rows in (found, other_pairs.withColumnRenamed("key", "pair")))
        return stored(asked.join(pairs.hint("shuffle_hash"), "pair").select(
            "mark", "word", "history", (F.col("score") + F.col("kept")).alias("score")), "katz")

    matched = reduce(DataFrame.union, map(joined, range(PARTS)))

    def uses(rows: DataFrame, word: str, **times: Column | int) -> DataFrame:
        """Words to look up, and how often each of their numbers counts."""
        return rows.where(F.col(word).isNotNull()).select(
            "mark", F.col(word).alias("key"),
            *(F.lit(times.get(name, 0)).cast("int").alias(f"{name}_times") for name in ("token", "own", "back", "of")))

    nothing, none = F.lit(None).cast("long"), F.lit(0.0)
    token, unseen = F.col("seen").isNotNull().cast("int"), F.coalesce(~F.col("seen"), F.lit(False)).cast("int")
    back, of = (F.coalesce(flag, F.lit(False)).cast("int") for flag in (~F.col("next_seen"), F.col("next_seen")))
    used = (uses(found.where("pair is null"), "word", token=token, own=unseen, back=back, of=-of)
            .union(uses(matched, "word", own=-1)).union(uses(matched, "history", back=-1, of=-1))
            .join(other_words.hint("shuffle_hash"), "key").select(
                "mark", nothing.alias("doc_id"), nothing.alias("n_tokens"), F.col("token_times").cast("double").alias("known"),
                (F.col("token_times") * F.col("base")).alias("base"),
                sum(F.col(f"{name}_times") * F.col(name) for name in ("own", "back", "of")).alias("score")))
    sums = (found.where("n_tokens is not null").select("mark", "doc_id", "n_tokens", "known", "base", "score").union(used)
            .union(matched.select("mark", nothing, nothing, none, none, "score"))
            .groupBy("mark").agg(
                F.max("doc_id").alias("doc_id"), F.count("n_tokens").alias("rows"), F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
                F.sum("base").alias("base_score"), F.sum("score").alias("score")))
    # Rows with the same id and text were summed up together.
    return (sums.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"),
                    F.round(F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
                    (F.col("base_score") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score")))

"""Line deduplication by an exact set-similarity join.

Lines are sets of lower-case words, ordered from rare to common.  Two sets with
a Jaccard similarity of ``t`` share a word among the first
``n - ceil(t * n) + 1`` of each, so lines meet by those words.  Sizes, the
positions of the shared word and a bit sketch of the words rule out most pairs;
the word sets of the rest decide.

A line that has many possible partners first asks the likeliest few.  Only if
those fail are the others looked at, so a crowd of similar lines costs about
as many comparisons as it has lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import discard, in_filter, key_filter, stored, whole_shards
from erpstar.llm.texts import Texts, mixed, sliced

SIMILARITY = 0.8
#: Word counts are kept for so many hash buckets, whatever the vocabulary.
BUCKET_BITS = 18
WORD_BITS = 48
#: Words that open more lines than this are split into pieces that meet pairwise.
SHARD_ROWS = 20_000
#: Lines meet in so many parts, by their opening words, so that the shuffle of only one is on disk.
PARTS = 3
#: Partners that a line asks first among the lines with the same opening word.
ASKED_FIRST = 4
#: Pairs compared at once.
PAIRS = 1 << 20
#: Bit sketches take 64 bits, and twice as many for lines above each of these sizes.
WIDER_ABOVE = (64, 160)
SKETCH = [f"sketch_{i}" for i in range(1 << len(WIDER_ABOVE))]


def _text_mark(text: Column) -> Column:
    """High bits that tell apart the texts of rows with the same id."""
    return F.shiftrightunsigned(F.xxhash64(text), 44).bitwiseAND(0x7FFFF) * F.lit(1 << 44)


def _ranks(counts: np.ndarray) -> np.ndarray:
    """The place of each bucket from rare to common."""
    out = np.empty(len(counts), np.uint64)
    out[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return out


class _Lines:
    """The word sets of the lines of some texts, words from rare to common.

    A word is a number of 48 bits, the rank of its bucket and more of its hash,
    so that numbers sort by rarity.
    """

    def __init__(self, texts: list[str], ranks: np.ndarray) -> None:
        t = Texts(texts, fold_case=True)
        start = t.line_starts()
        text = np.searchsorted(t.start, start, side="right") - 1
        number = np.arange(len(start)) - np.searchsorted(start, t.start)[text]
        per_line = np.diff(np.searchsorted(t.word_start, np.append(start, len(t.chars))))
        line = np.repeat(np.arange(len(start)), per_line)
        hashes = t.word_hashes()
        more = np.uint64(WORD_BITS - BUCKET_BITS)
        words = ranks[hashes >> np.uint64(64 - BUCKET_BITS)] << more | hashes & ((np.uint64(1) << more) - np.uint64(1))
        # Line numbers go into the 16 bits above the words, so one sort does both.
        for low in range(0, len(start), 1 << 16):
            part = slice(*np.searchsorted(line, (low, low + (1 << 16))))
            words[part] |= (line[part] - low).astype(np.uint64) << np.uint64(WORD_BITS)
            words[part].sort()
        words &= np.uint64((1 << WORD_BITS) - 1)
        new = np.append(True, (words[1:] != words[:-1]) | (line[1:] != line[:-1]))[:len(words)]
        self.words, line = words[new], line[new]
        #: First word of each line that has one, its text, its number there and its size.
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        at = line[self.first]
        self.text, self.number = text[at], number[at]
        self.size = np.diff(self.first, append=len(line))

    def sums(self, values: np.ndarray, how: np.ufunc) -> np.ndarray:
        return how.reduceat(values, self.first) if len(self.first) else np.zeros(0, np.uint64)

    def lists(self, values: pa.Array, size: np.ndarray) -> pa.ListArray:
        """The first ``size`` values of each line."""
        take = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.first, size)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), values.take(pa.array(take)))


def _bucket_counts(rows: DataFrame, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many items fall into each hash bucket, added up within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in items(batch):
                total += np.bincount(part, minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.record_batch([pa.array(there, pa.int32()), pa.array(total[there])], names=["bucket", "n"])

    found = rows.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def _line_keys(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mixed(doc.view(np.uint64) ^ mixed(place.view(np.uint64)))


def _sketches(lines: _Lines) -> list[np.ndarray]:
    """Bit sketches of the lines' word sets, 64 bits an array.

    Each word toggles one bit, so sets that differ in few words have close
    sketches.  All arrays toggled together make the 64-bit sketch of a wider one.
    """
    width = np.left_shift(64, np.searchsorted(WIDER_ABOVE, lines.size)).astype(np.uint64)
    bit = lines.words & (np.repeat(width, lines.size) - np.uint64(1))
    flag = np.uint64(1) << (bit & np.uint64(63))
    return [lines.sums(np.where(bit >> np.uint64(6) == i, flag, np.uint64(0)), np.bitwise_xor) for i in range(len(SKETCH))]


def _likeliest(a: np.ndarray, b: np.ndarray, apart: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, ...]:
    """The closest few ``b`` of each ``a``, with ``more`` where there are others."""
    order = np.lexsort((b, apart, a))
    a, b, apart, more = a[order], b[order], apart[order], more[order]
    keep = np.arange(len(a)) - np.searchsorted(a, a) < ASKED_FIRST
    more |= np.isin(a, a[~keep])
    return a[keep], b[keep], apart[keep], more[keep]


def _dealt(sets: DataFrame, every: bool) -> Iterator[DataFrame]:
    """A row for each line and opening word, in the shard where the word's lines
    meet, in parts of the words.  With ``every`` only words that open a line that asks."""
    def openers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).flatten().to_numpy() >> (64 - BUCKET_BITS) & ((1 << BUCKET_BITS) - 1)

    pieces = -(-_bucket_counts(sets.select("opening"), openers) // SHARD_ROWS)
    wanted = key_filter(sets.where("asks").select(F.explode("opening").alias("word")), "word") if every else None

    def run(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().view(np.uint64)
            size = np.diff(batch.column(0).offsets.to_numpy())
            row = np.repeat(np.arange(len(size)), size)
            position = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            keep = words % np.uint64(PARTS) == part
            if wanted is not None:
                keep &= in_filter(wanted, words)
            words, row, position = words[keep], row[keep], position[keep]
            many = pieces[words >> np.uint64(64 - BUCKET_BITS)]
            own = _line_keys(batch.column(1).to_numpy()[row], batch.column(2).to_numpy()[row]) % many.astype(np.uint64)
            other = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            entry = np.repeat(np.arange(len(row)), many)
            own = own[entry].astype(np.int64)
            pair = np.minimum(own, other) * (1 << 24) + np.maximum(own, other)
            shard = np.where(many[entry] > 1, mixed(words[entry] ^ mixed(pair.astype(np.uint64))), words[entry])
            take = pa.array(row[entry])
            yield pa.record_batch([pa.array(shard.view(np.int64)), pa.array(position[entry], pa.int32()),
                                   *(c.take(take) for c in batch.columns[1:])],
                                  names=["shard", "position", *batch.schema.names[1:]])

    sketches = "".join(f", {c} long" for c in SKETCH)
    for part in range(PARTS):
        yield (sets.select("opening", "doc_id", "place", "size", "asks", *SKETCH).mapInArrow(
            partial(run, part=part), f"shard long, position int, doc_id long, place long, size int, asks boolean{sketches}")
            .repartition("shard").sortWithinPartitions("shard", "size"))


def _partners(sets: DataFrame, similarity: float, every: bool) -> DataFrame:
    """Possible earlier partners ``doc_2``, ``place_2`` of the lines that ask.

    The likeliest few in each shard, with ``more`` where there are others, or
    ``every`` one.  Written out, each pair once.
    """
    def matched(part: pa.Table) -> pa.RecordBatch:
        shard, position, doc, place, size, asks, *sketch = (c.to_numpy() for c in part.columns)
        size = size.astype(np.int64)
        words_left = size - position
        bits = [c.view(np.uint64) for c in sketch]
        narrow, width = np.bitwise_xor.reduce(bits), np.searchsorted(WIDER_ABOVE, size)
        common_of = np.ceil(similarity / (1 + similarity) * np.arange(2 * size.max(initial=0) + 1) - 1e-9).astype(np.int64)
        # Rows of a shard come by size, so those not too small for a row end right before it.
        by_size = np.cumsum(np.append(True, shard[1:] != shard[:-1])) << 32
        least = np.searchsorted(by_size + size, by_size + np.ceil(similarity * size - 1e-9).astype(np.int64))
        here, asking = np.arange(len(size)), np.append(0, np.cumsum(asks))
        smaller = np.where(asking[here + 1] > asking[least], here - least, 0)
        ends = np.searchsorted(np.cumsum(smaller), np.arange(PAIRS, smaller.sum() + PAIRS, PAIRS))
        found = [np.zeros((4, 0), np.int64)]
        for low, high in zip(np.append(0, ends + 1), np.minimum(ends + 1, len(size))):
            n = smaller[low:high]
            a = np.repeat(here[low:high], n)
            b = a - 1 - (np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n))
            common = common_of[size[a] + size[b]]
            # Holds for the first word that both have, which opens both.
            able = np.minimum(words_left[a], words_left[b]) >= common
            a, b, common = a[able], b[able], common[able]
            differing = size[a] + size[b] - 2 * common
            able = np.bitwise_count(narrow[a] ^ narrow[b]) <= differing
            a, b, differing = a[able], b[able], differing[able]
            apart = np.where(width[a] == width[b], sum(np.bitwise_count(c[a] ^ c[b]).astype(np.int64) for c in bits), 0)
            later = (doc[a] > doc[b]) | (doc[a] == doc[b]) & (place[a] > place[b])
            a, b = np.where(later, a, b), np.where(later, b, a)
            able = (apart <= differing) & asks[a]
            pairs = a[able], b[able], apart[able], np.zeros(able.sum(), bool)
            found.append(np.array(pairs if every else _likeliest(*pairs), np.int64))
        a, b, apart, more = np.concatenate(found, axis=1)
        if not every:
            a, b, apart, more = _likeliest(a, b, apart, more > 0)
        return pa.record_batch([pa.array(x) for x in (doc[a], place[a], doc[b], place[b], more > 0)],
                               names=["doc_id", "place", "doc_2", "place_2", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(matched, whole_shards(batches, 1 << 16))

    parts = [stored(dealt.mapInArrow(run, "doc_id long, place long, doc_2 long, place_2 long, more boolean"), "lines")
             for dealt in _dealt(sets, every)]
    out = stored(reduce(DataFrame.union, parts).groupBy("doc_id", "place", "doc_2", "place_2").agg(F.max("more").alias("more")), "lines")
    discard(*parts)
    return out


def _confirmed(texts: DataFrame, pairs: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose word sets are as similar as asked."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([pa.array(_line_keys(b.column(0).to_numpy(), b.column(1).to_numpy()).view(np.int64))], names=["key"])

    ends = pairs.select("doc_id", "place").union(pairs.select("doc_2", "place_2"))
    wanted = key_filter(ends.mapInArrow(keyed, "key long"), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, part in sliced(batch.column(2).to_pylist()):
                count = np.array([t.count("\n") + 1 for t in part])
                text = np.repeat(np.arange(len(part)), count)
                number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                doc, place = ids[first + text], marks[first + text] | number
                keep = np.flatnonzero(in_filter(wanted, _line_keys(doc, place)))
                if not len(keep):
                    continue
                split = {i: part[i].split("\n") for i in set(text[keep].tolist())}
                lines = _Lines([split[i][n] for i, n in zip(text[keep].tolist(), number[keep].tolist())], ranks)
                keep = keep[lines.text]
                yield pa.record_batch([pa.array(doc[keep]), pa.array(place[keep]), lines.lists(pa.array(lines.words.view(np.int64)), lines.size)],
                                      names=["doc", "line", "words"])

    words = texts.mapInArrow(run, "doc long, line long, words array<long>").dropDuplicates(["doc", "line"])
    one, two = words.withColumnRenamed("words", "words_1"), words.withColumnRenamed("words", "words_2")
    shared = F.size(F.array_intersect("words_1", "words_2"))
    return (pairs.join(one, (F.col("doc_id") == one["doc"]) & (F.col("place") == one["line"])).drop("doc", "line")
            .join(two, (F.col("doc_2") == two["doc"]) & (F.col("place_2") == two["line"]))
            .where(shared >= similarity * (F.size("words_1") + F.size("words_2") - shared) - 1e-9)
            .select("doc_id", "place").distinct())


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``marks`` of the documents with lines that match an earlier
    line: a mark holds the text's mark and the line's number from 0.

    Lines match if the Jaccard similarity of their words, A-Z lowered, is at
    least ``similarity``.  Earlier means a smaller ``doc_id``, or a smaller line number
    in the same text.  Lines are judged on the given texts.  Lines without a word
    match nothing, and rows with a null id or text take no part.
    """
    texts = (documents.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long"), _text_mark(F.col("text")).alias("mark"), "text"))

    def buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, part in sliced(batch.column(0).to_pylist()):
            yield (Texts(part, fold_case=True).word_hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    ranks = _ranks(_bucket_counts(texts.select("text"), buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, part in sliced(batch.column(2).to_pylist()):
                lines = _Lines(part, ranks)
                opening = lines.size - np.ceil(similarity * lines.size - 1e-9).astype(np.int64) + 1
                yield pa.record_batch(
                    [pa.array(mixed(lines.sums(mixed(lines.words), np.add)).view(np.int64)), pa.array(ids[first + lines.text]),
                     pa.array(marks[first + lines.text] | lines.number), pa.array(lines.size, pa.int32()),
                     lines.lists(pa.array(mixed(lines.words).view(np.int64)), opening),
                     *(pa.array(c.view(np.int64)) for c in _sketches(lines))],
                    names=["words_hash", "doc_id", "place", "size", "opening", *SKETCH])

    sketches = "".join(f", {c} long" for c in SKETCH)
    lines = stored(texts.mapInArrow(run, f"words_hash long, doc_id long, place long, size int, opening array<long>{sketches}"), "lines")
    # Equal sets are settled by their first line; only first lines go on.
    first = (lines.groupBy("words_hash").agg(F.min(F.struct("doc_id", "place", "size", "opening", *SKETCH)).alias("first"))
             .select("words_hash", "first.*"))
    first = stored(first, "lines")

    asked = _partners(first.withColumn("asks", F.lit(True)), similarity, every=False)
    near = stored(_confirmed(texts, asked, ranks, similarity), "lines")
    used = [lines, first, asked, near]
    unsure = asked.where("more").select("doc_id", "place").distinct().join(near, ["doc_id", "place"], "left_anti")
    if not unsure.isEmpty():
        asking = stored(first.join(unsure.withColumn("asks", F.lit(True)), ["doc_id", "place"], "left")
                        .withColumn("asks", F.coalesce("asks", F.lit(False))), "lines")
        others = _partners(asking, similarity, every=True)
        near = near.union(_confirmed(texts, others, ranks, similarity))
        used += [asking, others]

    settled = first.select("words_hash", F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place")).join(
        near.select(F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place"), F.lit(True).alias("near")),
        ["first_doc", "first_place"], "left")
    later = (F.col("doc_id") != F.col("first_doc")) | (F.col("place") != F.col("first_place")) | F.col("near").isNotNull()
    out = stored(lines.select("words_hash", "doc_id", "place").join(settled, "words_hash").where(later)
                 .groupBy("doc_id").agg(F.collect_set("place").alias("marks")), "lines")
    discard(*used)
    return out


def removed_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``removed``, the sorted numbers from 0 of the lines that
    match an earlier line, for every row."""
    marks = repeated_lines(documents, similarity).withColumnRenamed("doc_id", "marked")
    own = documents.select(F.col("doc_id").cast("long"), _text_mark(F.col("text")).alias("own"))
    mine = F.filter("marks", lambda m: F.shiftright(m, 44) == F.shiftright("own", 44))
    return (own.join(marks, own["doc_id"] == marks["marked"], "left").select(
        "doc_id", F.coalesce(F.array_sort(F.transform(mine, lambda m: m.bitwiseAND(F.lit((1 << 44) - 1)))),
                             F.array().cast("array<long>")).alias("removed")))


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, all columns kept, without the lines that match an earlier
    line.  A text may end up empty; null texts stay null."""
    marks = repeated_lines(documents, similarity).select(F.col("doc_id").alias("marked"), "marks")
    numbered = F.filter("marks", lambda m: F.shiftright(m, 44) == F.shiftright(_text_mark(documents["text"]), 44))
    numbers = F.transform(numbered, lambda m: m.bitwiseAND(F.lit((1 << 44) - 1)).cast("int"))
    kept = F.filter(F.split(documents["text"], "\n", -1), lambda _line, i: ~F.array_contains("gone", i))
    joined = documents.join(marks, documents["doc_id"] == marks["marked"], "left").withColumn("gone", numbers)
    text = F.when(F.col("marks").isNull(), documents["text"]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])

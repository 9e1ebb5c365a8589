"""How text filters interact: what each removes in every order of applying them.

A document's failures form a mask with one bit for each filter.  Counts of masks
add up, so the outcome of every order follows from one small table of them.

All filters look at a text alone but the last, which fails texts that a document
with a smaller id has.  A counting Bloom filter finds the texts that cannot
repeat: every text counts up two cells of a sketch, sketches of all tasks are
added, and a text with a cell of its own is unique.  Only the others are brought
together by a digest of the whole text to find the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpstar.llm.tables import stored

#: The sketch has eight cells for each text, but at most two to this power.  Beyond
#: some 50 million texts it clears ever fewer of them; at worst, 50 bytes of
#: every document are shuffled.
MOST_CELL_BITS = 27
#: Tasks that each fill a sketch of their own before these are added.
SKETCHES = 64
#: Cells that are added together.
CHUNK = 1 << 16


def _cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each text, one in either half of the sketch."""
    half = np.uint64((1 << bits - 1) - 1)
    return keys & half, (keys >> np.uint64(32) & half) + half + np.uint64(1)


def shared_cells(marks: DataFrame, bits: int) -> np.ndarray:
    """The cells that two texts or more count up, as a bit set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for cells in _cells(batch.column(0).to_numpy().view(np.uint64), bits):
                cell, times = np.unique(cells, return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, 2)
        for chunk, part in enumerate(counts.reshape(-1, min(CHUNK, 1 << bits))):
            if part.any():
                yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([part.tobytes()])], names=["chunk", "counts"])

    def add(sketches: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint8).astype(np.int32) for c in sketches["counts"].to_pylist())
        return pa.table({"chunk": sketches["chunk"][:1], "shared": [np.packbits(total > 1).tobytes()]})

    added = (marks.select("key").coalesce(SKETCHES).mapInArrow(count, "chunk int, counts binary")
             .groupBy("chunk").applyInArrow(add, "chunk int, shared binary").toArrow())
    shared = np.zeros((max(1, (1 << bits) // CHUNK), min(CHUNK, 1 << bits) // 8), np.uint8)
    for chunk, part in zip(added["chunk"].to_pylist(), added["shared"].to_pylist()):
        shared[chunk] = np.frombuffer(part, np.uint8)
    return shared.reshape(-1)


def possible_repeats(marks: DataFrame) -> DataFrame:
    """The rows whose text may occur twice.  None that does is left out."""
    bits = min(MOST_CELL_BITS, max(10, (8 * marks.count()).bit_length()))
    shared = shared_cells(marks, bits)

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for cell in _cells(batch["key"].to_numpy().view(np.uint64), bits):
                keep &= (shared[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            yield batch.filter(pa.array(keep))

    return marks.mapInArrow(lookup, marks.schema)


def failure_counts(documents: DataFrame, part: Column, filters: dict[str, Column], labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask`` of failed filters: ``n``, and how
    many of them are labelled ``good`` and ``toxic``.

    Bit i of a mask stands for the i-th of ``filters``; the bit after them
    marks texts that a document with a smaller id has.
    """
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    text = F.coalesce("text", F.lit(""))
    marks = stored(documents.withColumn("text", text).select(
        "doc_id", part.alias("part"), mask.alias("mask"), F.xxhash64("text").alias("key"),
        F.unhex(F.sha2("text", 256)).alias("digest")), "filter-marks")
    # A missing id is neither smaller nor greater than another.
    repeats = possible_repeats(marks.where("doc_id is not null"))
    smallest = repeats.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    later = stored(repeats.join(smallest, ["doc_id", "digest"], "left_anti").select("doc_id", "part", "mask"), "repeated-texts")
    # A repeated text moves from the mask of its other failures to that mask with one more bit.
    moves = (marks.select("doc_id", "part", "mask", F.lit(1).alias("n"))
             .union(later.select("doc_id", "part", "mask", F.lit(-1)))
             .union(later.select("doc_id", "part", F.col("mask") + (1 << len(filters)), F.lit(1))))
    labelled = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    rows = moves.select("part", "mask", "n", none.alias("good"), none.alias("toxic")).union(
        moves.join(labelled, "doc_id").select("part", "mask", none, F.col("n") * F.col("good"), F.col("n") * F.col("toxic")))
    return rows.groupBy("part", "mask").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("n", "good", "toxic")])


def audit_filters(documents: DataFrame, part: Column, filters: dict[str, Column], repeats: str, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per ``part``.

    ``filters`` names conditions on ``text`` that a failing document meets
    (null texts count as empty); ``repeats`` names the filter for texts that a
    document with a smaller id has.  Names have one letter, and an order is
    written as its letters.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    Returns ``part``, ``filter_order``, ``step`` and counts of documents:
    ``kept`` after the step; ``removed`` by it; ``redundant``, failing its
    filter but removed before; ``unique_fails``, failing no other filter;
    ``good_lost`` and ``toxic_lost``, removed here and labelled so; ``shapley``,
    what the filter removes summed over all orders.
    """
    names = [*filters, repeats]
    size = len(names)
    bit = {name: 1 << i for i, name in enumerate(names)}
    orders = ["".join(o) for o in permutations(sorted(names))]
    before = [sum(bit[n] for n in o[:step]) for o in orders for step in range(size)]
    own = [bit[o[step]] for o in orders for step in range(size)]
    # In how many orders exactly the filters of a set come before a filter.
    lead = lambda s: factorial(s.bit_count()) * factorial(size - 1 - s.bit_count())
    weights = {b: [-lead(s - b) if s & b else lead(s) for s in range(1 << size)] for b in bit.values()}

    passed = lambda c: F.sum(F.when(F.col("mask").bitwiseAND(F.col("checked")) == 0, F.col(c)).otherwise(0)).alias(c)
    survivors = (failure_counts(documents, part, filters, labels)
                 .withColumn("checked", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))))
                 .groupBy("part", "checked").agg(passed("n"), passed("good"), passed("toxic")))
    # For each part, the documents that pass all filters of a set, by the set's number.
    by_set = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("checked", "n", "good", "toxic"))).alias("left"))
    left = lambda checked: F.get("left", checked)
    steps = by_set.select("part", "left", F.explode(F.sequence(F.lit(0), F.lit(len(own) - 1))).alias("at")).select(
        "*", F.get(F.lit(before), F.col("at")).alias("before"), F.get(F.lit(own), F.col("at")).alias("own"))
    after = F.col("before") + F.col("own")
    lost = lambda c: left(F.col("before"))[c] - left(after)[c]
    everything = F.lit((1 << size) - 1)
    share = F.element_at(F.create_map(*[F.lit(x) for b, w in weights.items() for x in (b, w)]), F.col("own"))
    return steps.select(
        "part", F.get(F.lit(orders), F.floor(F.col("at") / size).cast("int")).alias("filter_order"),
        (F.col("at") % size + 1).cast("int").alias("step"), left(after)["n"].alias("kept"), lost("n").alias("removed"),
        (left(F.lit(0))["n"] - left(F.col("own"))["n"] - lost("n")).alias("redundant"),
        (left(everything - F.col("own"))["n"] - left(everything)["n"]).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.aggregate(F.zip_with("left", share, lambda l, w: l["n"] * w), F.lit(0).cast("long"), lambda a, b: a + b).alias("shapley"))

"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits: a bit is set if it is set in more than half of the
XXH64 hashes (seed 42) of the text's word shingles.  Documents whose
fingerprints differ in at most a few bits are linked.

Fingerprints that differ in ``r`` bits agree in at least two of ``r + 2``
blocks of bits, so each pair of blocks deals them into shards in which every
link is found.  A shard is searched through a BK-tree, whose nodes keep their
children by Hamming distance: a search follows only the edges within the
radius.  The trees together grow with the corpus, so each is built where its
shard lands rather than broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.llm.components import connected_components
from erpstar.llm.tables import stored, whole_shards

SEED = 42
#: Larger shards are split into pieces, and every two pieces meet.
SHARD_ROWS = 4096
#: Tree nodes visited at once.
FRONTIER = 1 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit number.

    A-Z are lowered; a text of fewer words than a shingle has one shingle of
    all its words, and one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)),
                         np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; null counts as an
    empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or "", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())],
                                  names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _trees(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree for each run of equal shard numbers, all built at once.

    Rows are nodes.  Returns the root of each row's tree, and the edges as
    sorted keys (parent * 65 + distance) with their children.
    """
    new = np.concatenate(([True], shard[1:] != shard[:-1]))
    roots = np.flatnonzero(new)[np.cumsum(new) - 1]
    rows = np.flatnonzero(~new)
    at = roots[rows]
    keys, children = [], []
    while len(rows):
        key = at * 65 + np.bitwise_count(prints[rows] ^ prints[at])
        edge, first, inverse = np.unique(key, return_index=True, return_inverse=True)
        child = rows[first]
        keys.append(edge)
        children.append(child)
        at = child[inverse]
        on = rows != at
        rows, at = rows[on], at[on]
    if not keys:
        return roots, np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return roots, key[order], child[order]


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of the paired rows; ``parent`` points to each set's
    smallest row."""
    while True:
        pa_, pb = parent[a], parent[b]
        apart = pa_ != pb
        if not apart.any():
            return
        a, b, pa_, pb = a[apart], b[apart], pa_[apart], pb[apart]
        np.minimum.at(parent, np.maximum(pa_, pb), np.minimum(pa_, pb))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def near_sets(shard: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its set, where sets join the rows of one
    shard that are at most ``radius`` bits apart.  ``shard`` is sorted."""
    roots, keys, children = _trees(shard, prints)
    parent = np.arange(len(prints))
    sizes = np.arange(len(prints)) - roots + 1
    blocks = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), FRONTIER))
    for low, high in zip(blocks, np.append(blocks[1:], len(prints))):
        asking = np.arange(low, high)
        node = roots[low:high]
        while len(asking):
            # A child comes after its parent, so later nodes need no visit.
            earlier = node < asking
            asking, node = asking[earlier], node[earlier]
            distance = np.bitwise_count(prints[asking] ^ prints[node]).astype(np.int64)
            near = distance <= radius
            _join(parent, asking[near], node[near])
            first = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
            last = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            many = last - first
            asking = np.repeat(asking, many)
            edge = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
            node = children[edge]
    return parent


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at most
    ``max_bits`` apart: at most one for each fingerprint and shard."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    dealt = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y)).cast("long")))
        for i, (x, y) in enumerate(combinations(masks, 2))])).alias("shard"))

    # Of shards with many members every two pieces meet in a shard of their own.
    pieces = F.ceil(F.col("count") / SHARD_ROWS).cast("int")
    large = dealt.groupBy("shard").count().where(F.col("count") > SHARD_ROWS).select("shard", pieces.alias("pieces"))
    piece = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    split = (dealt.join(large, "shard", "left")
             .select("fingerprint", "shard", piece.alias("own"), F.explode(
                 F.when(F.col("pieces").isNull(), F.array(F.lit(0)))
                 .otherwise(F.sequence(F.lit(0), F.col("pieces") - 1))).alias("other"))
             .select(F.when(F.col("own").isNull(), F.col("shard")).otherwise(
                 F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))).alias("shard"),
                 "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_shards(batches, 1 << 16):
            values = part.column("fingerprint").to_numpy()
            first = near_sets(part.column("shard").to_numpy(), values.view(np.uint64), max_bits)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.record_batch([pa.array(values[linked]), pa.array(values[first[linked]])],
                                  names=["a", "b"])

    return (split.repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .select("shard", "fingerprint").mapInArrow(run, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Returns for each row ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest ``doc_id`` that links reach, its own
    included.  Empty and null texts share fingerprint zero and are linked like
    any other; rows with a null ``doc_id`` link others but name no group unless
    nothing else is in it, when ``component_id`` is null.  Repeated rows stay.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    stars = connected_components(near_links(distinct, max_bits))
    stars = stars.union(stars.select("root", "root").distinct())
    named = (stars.join(distinct, stars["node"] == distinct["fingerprint"])
             .groupBy("root").agg(F.min("least").alias("component")))
    groups = (distinct.join(stars.join(named, "root"), distinct["fingerprint"] == stars["node"], "left")
              .select(F.col("fingerprint").alias("of"), F.coalesce("component", "least").alias("component_id")))
    return (prints.join(groups, prints["fingerprint"] == groups["of"])
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))

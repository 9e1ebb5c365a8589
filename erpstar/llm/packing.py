"""Packing tokenised documents into training sequences.

Shortest-pack-first over the length histogram: piece lengths are placed longest
first, each on the packs that are shortest so far.  Only counts of packing
patterns are kept, so the work depends on the sequence length and not on the
number of documents; patterns then meet the pieces by rank.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erpstar.llm.tables import stored

SEQUENCE = 2048
END_ID = 1
#: Words whose ids a Python process remembers.
CACHED_WORDS = 1 << 20
#: Ranks are counted in so many hash buckets of each length.
RANK_BUCKETS = 256


#: Words of plain letters, and marks after them.
PLAIN = re.compile(rb"([A-Za-z]+)([.,;:!?]*)")
PROBES = (b"Probing", b"words.", b"OF,?!", b"thereabouts;:")


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    The tokenizer must treat ASCII white space as a mere separator, as
    those with word ends do; words are then encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        # Where plain words reach the tokenizer's model in lower case and apart
        # from the marks after them, they can go there directly, which is faster.
        self.direct = False
        expected = [self._encoded([w]) for w in PROBES]
        self.direct = True
        self.direct = expected == [self._encoded([w]) for w in PROBES]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        plain = [PLAIN.fullmatch(w) if self.direct else None for w in words]
        rest = iter(self.tokenizer.encode_batch_fast(
            [w.decode() for w, p in zip(words, plain) if not p], add_special_tokens=False))
        model = self.tokenizer.model
        return [np.array([t.id for part in p.groups() if part for t in model.tokenize(part.decode().lower())]
                         if p else next(rest).ids, "<u4").tobytes() for p in plain]

    def encode(self, text: str) -> bytes:
        parts = text.encode("utf-8", "replace").split()
        known = self.words
        new = list({w for w in parts if w not in known})
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(parts))
            known.update(zip(new, self._encoded(new)))
        return b"".join([known[w] for w in parts])


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut it into pieces of at
    most ``sequence`` tokens.

    Returns for each piece ``doc_id``, ``start`` and ``length`` in tokens,
    ``ids_crc32`` of its ids and the document's ``doc_tokens``.  A null or
    empty text is one piece with the end alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordTokenizer(tokenizer))
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            totals = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = memoryview(tokens.encode(text or "") + end)
                totals.append(len(ids) // 4)
                rows += [(row, i // 4, len(part := ids[i:i + 4 * sequence]) // 4, zlib.crc32(part))
                         for i in range(0, len(ids), 4 * sequence)]
            row, start, length, crc = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 4
            yield pa.record_batch([batch.column(0).take(row), start, length, crc, pa.array(totals, pa.int64()).take(row)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """How often each pattern, a tuple of piece lengths, is packed.

    ``histogram`` has the number of pieces of each length.  Lengths go longest
    first onto the shortest packs that have room, new packs take the rest.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    used: list[int] = []

    def add(count: int, pattern: tuple[int, ...], size: int) -> None:
        if size not in packs:
            packs[size] = []
            heapq.heappush(used, size)
        packs[size].append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left, done = histogram[length], []
        while left and used and used[0] + length <= sequence:
            size = used[0]
            count, pattern = packs[size].pop()
            if not packs[size]:
                del packs[heapq.heappop(used)]
            # Each pack takes as many pieces as an even share gives it.
            each = max(1, min((sequence - size) // length, left // count))
            placed = min(count, left // each)
            left -= placed * each
            done.append((placed, pattern + (length,) * each, size + each * length))
            if count > placed:
                add(count - placed, pattern, size)
        for count, pattern, size in done:
            add(count, pattern, size)
        each = sequence // length
        if left >= each:
            add(left // each, (length,) * each, each * length)
        if left % each:
            add(1, (length,) * (left % each), left % each * length)
    return [pack for size in sorted(packs, reverse=True) for pack in packs[size]]


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 without gaps among the pieces of each length.

    A common length is ranked in hash buckets, each with the number of pieces
    before it, so no length has to pass through one task.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)).cast("int"))
    by_bucket = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most a row for each length and bucket.
    before = (dealt.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(by_bucket), F.lit(0)).alias("before")))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.join(F.broadcast(before), ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.row_number().over(inside) - 1).drop("bucket", "before"))


def pack_documents(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence`` tokens.

    Returns the columns of ``token_pieces`` and, for each piece, its
    ``sequence_id`` (from 0 without gaps) and its ``offset`` there.  The
    pieces of a sequence follow one another without gaps.
    """
    pieces = stored(token_pieces(documents, tokenizer, sequence, end_id), "pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    # For each length, the runs of ranks that fall to the same place of a pattern.
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken = dict.fromkeys(histogram, 0)
    sequences = 0
    for count, pattern in packing_patterns(histogram, sequence):
        offset = 0
        for length in pattern:
            places.setdefault(length, []).append((taken[length], sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    table = {length: np.array(p, np.int64) for length, p in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            out = np.empty((2, len(length)), np.int64)
            for one in np.unique(length):
                mine = np.flatnonzero(length == one)
                runs = table[one]
                run = runs[np.searchsorted(runs[:, 0], rank[mine], side="right") - 1]
                out[0, mine], out[1, mine] = run[:, 1] + rank[mine] - run[:, 0], run[:, 2]
            yield pa.record_batch([*batch.columns[:-1], *map(pa.array, out)],
                                  names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return _ranked(pieces).select(*pieces.columns, "rank").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

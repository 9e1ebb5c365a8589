"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word's prefix ends in exactly one token.  An automaton over the
vocabulary names, at every character, all tokens that end there; the one that
may follow the last token of the prefix before it is kept.  Following these
last tokens back from the end of the word gives its ids, in time that grows with
the word's length and without applying a single merge.

Whether two tokens may stand side by side depends on the two alone: undoing
their merges, latest first, must never show a pair at the border that would have
been merged earlier.  This holds for merge lists in which every merge comes
after those that make its parts, which is checked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from erpstar.llm.texts import sliced

#: Distance from a character to the one that stands for it at the end of a word.
WORD_END = 0x1000
#: Words whose ids a Python process remembers.
CACHED_WORDS = 1 << 20


class PairMerges:
    """The merge list of a tokenizer as tests on neighbouring tokens."""

    def __init__(self, model: dict) -> None:
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model.get("type") != "BPE" or unsupported:
            raise ValueError(f"not a plain byte-pair vocabulary: {model.get('type')} {unsupported}")
        size = max(vocabulary.values()) + 1
        self.rank = [-1] * size
        self.left, self.right, self.length = list(range(size)), list(range(size)), [0] * size
        self.merged: dict[tuple[int, int], int] = {}
        used: set[int] = set()
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            used |= {left, right}
            if self.rank[whole] >= 0 or whole in used:
                raise ValueError(f"merge {rank} repeats a token or comes before its parts")
            self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
            self.merged[left, right] = rank
        self.automaton = ahocorasick.Automaton()
        self.follows: dict[int, bool] = {}
        self.ids = [t.to_bytes(4, "little") for t in range(size)]
        self.suffixed = bool(suffix)
        whole_tokens = [self.rank[t] < 0 for t in range(size)]
        for token in sorted(vocabulary.values(), key=self.rank.__getitem__):
            if self.rank[token] >= 0:
                a, b = self.left[token], self.right[token]
                whole_tokens[token] = whole_tokens[a] and whole_tokens[b] and self._side_by_side(a, b, self.rank[token])
        for text, token in vocabulary.items():
            if suffix and text.endswith(suffix) and text != suffix:
                text = self._ended(text[:-len(suffix)])
            self.length[token] = len(text)
            if whole_tokens[token] and (self.rank[token] >= 0 or len(text) == 1):
                self.automaton.add_word(text, token)
        self.automaton.make_automaton()

    def _ended(self, text: str) -> str:
        return text[:-1] + chr(ord(text[-1]) + WORD_END) if self.suffixed else text

    def _side_by_side(self, a: int, b: int, until: int) -> bool:
        """Whether no merge before ``until`` joins anything over the border of ``a`` and ``b``."""
        rank, a_until, b_until = self.rank, until, until
        while True:
            joined = self.merged.get((a, b))
            # Of equal pairs, the leftmost is merged first.
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if rank[a] < 0 and rank[b] < 0:
                return True
            if rank[a] > rank[b]:
                a_until, a = rank[a], self.right[a]
            else:
                b_until, b = rank[b], self.left[b]

    def encode(self, word: str) -> bytes:
        """Ids of one word, given in the characters of the vocabulary."""
        follows, length, size = self.follows, self.length, len(self.rank)
        last = [-1] * len(word)
        for end, token in self.automaton.iter(self._ended(word)):
            if last[end] < 0:
                before = end - length[token]
                if before >= 0:
                    pair = last[before] * size + token
                    if pair not in follows:
                        follows[pair] = pair >= 0 and self._side_by_side(last[before], token, len(self.merged))
                    if not follows[pair]:
                        continue
                last[end] = token
        ids, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            if token < 0:
                raise ValueError(f"the vocabulary lacks a character of {word!r}")
            ids.append(self.ids[token])
            at -= length[token]
        ids.reverse()
        return b"".join(ids)


class TextEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    The tokenizer file's own rules normalise a text and split it into words;
    they must treat ASCII white space as a mere separator, as those with word
    ends do.  Each distinct word is encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"]):
            raise ValueError("added tokens must match the text as it stands")
        self.merges = PairMerges(rules["model"])
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        library = Tokenizer.from_file(path)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.pieces: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def _pieces(self, text: str) -> Iterator[tuple[int, bytes]]:
        """Place and ids of each piece of a normalised text."""
        for piece, (start, _) in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.pieces[piece] = self.merges.encode(piece)
            yield start, ids

    def _single(self, word: str) -> bytes:
        parts = self.special.split(word) if self.special else [word]
        return b"".join(int(self.added[p]).to_bytes(4, "little") if p in self.added
                        else b"".join(ids for _, ids in self._pieces(self.normalise(p))) for p in parts if p)

    def _learn(self, new: list[bytes]) -> None:
        """Encode words that are not known yet, together where they stay apart."""
        texts = [w.decode() for w in new]
        plain = [t for t in texts if t.split() == [t] and not (self.special and self.special.search(t))]
        joined = self.normalise(" ".join(plain))
        ends = np.flatnonzero(np.frombuffer((joined + " ").encode("utf-32-le"), np.uint32) == 32).tolist()
        if len(ends) == len(plain):
            ids: list[list[bytes]] = [[] for _ in plain]
            at = 0
            for start, piece in self._pieces(joined):
                while start > ends[at]:
                    at += 1
                ids[at].append(piece)
            self.words.update((t.encode(), b"".join(i)) for t, i in zip(plain, ids))
        self.words.update((w, self._single(t)) for w, t in zip(new, texts) if w not in self.words)

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [t.encode().split() for t in texts]
        known = self.words
        new = {w for words in parts for w in words if w not in known}
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                self.pieces.clear()
                new = {w for words in parts for w in words}
            self._learn(list(new))
        return [b"".join([known[w] for w in words]) for words in parts]


_encoders: dict[str, TextEncoder] = {}


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: its token ids as
    little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  No ids are added at the ends; a null or empty text has none.  Each row
    gives one row, repeated ids included.
    """
    schema = documents.select("doc_id").schema.add("ids", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, TextEncoder(tokenizer))
        for batch in batches:
            for first, texts in sliced(batch.column(1).to_pylist()):
                ids = encoder.encode(texts)
                yield pa.record_batch([batch.column(0).slice(first, len(ids)), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def token_texts(tokenizer: str) -> pa.Array:
    """The text of every id, special ones included; null where an id has none."""
    library = Tokenizer.from_file(tokenizer)
    if library.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    known = {i: t for t, i in library.get_vocab(with_added_tokens=True).items()}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.string())


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and their ``text``: the tokens joined by single
    spaces, as the tokenizers library does for files without a decoder.  Null
    and empty ids give an empty text."""
    schema = encoded.select("doc_id", "ids").schema.add("text", "string")
    tables: dict[str, pa.Array] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tables.get(tokenizer) or tables.setdefault(tokenizer, token_texts(tokenizer))
        for batch in batches:
            ids = [i or b"" for i in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            flat = tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")
            yield pa.record_batch([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)

import json
import os
from random import Random

import numpy as np
import pytest
from corpus import frame, mixed_texts
from tokenizers import Tokenizer

from erpstar.llm.bpe import PairMerges, TextEncoder, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_ids_and_texts_equal_the_library(spark):
    texts = mixed_texts(7) + ["Don't  <|endoftext|> stop É 100% 'S x<|endoftext|>y", "ΑΣ İx\x0b\x0cy z　a",
                              "a" * 5000, "ab" * 3000, "　", "́e ́"]
    library = Tokenizer.from_file(PATH)
    rows = decode_ids(encode_texts(frame(spark, texts), PATH), PATH).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert numbers(r.ids) == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def merged_one_by_one(word, merges):
    """Ids by the definition: the earliest merge first, from left to right."""
    parts = list(word)
    while True:
        found = [(merges[a, b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (a, b) in merges]
        if not found:
            return parts
        _, i = min(found)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_random_merge_lists_equal_merging_one_by_one():
    rng = Random(3)
    for _ in range(60):
        tokens, merges = list("abc"), {}
        for _ in range(rng.randint(1, 25)):
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges[pair] = len(merges)
                tokens.append("".join(pair))
        rules = PairMerges({"type": "BPE", "vocab": {t: i for i, t in enumerate(tokens)}, "merges": [list(p) for p in merges]})
        for _ in range(60):
            word = "".join(rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 30)))
            assert [tokens[i] for i in numbers(rules.encode(word))] == merged_one_by_one(word, merges)


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr("erpstar.llm.bpe.CACHED_WORDS", 3)
    encoder, library = TextEncoder(PATH), Tokenizer.from_file(PATH)
    for text in ("one two", "three two four", "five one"):
        assert numbers(encoder.encode([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_merges_before_their_parts_are_refused():
    model = json.load(open(PATH, encoding="utf-8"))["model"]
    model["merges"] = model["merges"][::-1]
    with pytest.raises(ValueError, match="comes before its parts"):
        PairMerges(model)


def test_repeated_rows_and_no_rows(spark):
    df = frame(spark, ["same text"] * 3 + [None], [1, 1, None, 2]).selectExpr("*", "1 as ids", "2 as length")
    rows = decode_ids(encode_texts(df, PATH), PATH).collect()
    assert len(rows) == 4 and {r.text for r in rows if r.doc_id != 2} == {"same</w> text</w>"}
    assert decode_ids(encode_texts(df.limit(0), PATH), PATH).count() == 0

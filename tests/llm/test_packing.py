import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
from corpus import frame, mixed_texts
from tokenizers import Tokenizer

from erpstar.llm.packing import pack_documents, packing_patterns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_piece(spark):
    texts = mixed_texts(7) + ["Don't  <|endoftext|> stop É\u0301 100% 'S", "Plain words, all of them; it's A.B.?! x.,y", "ΑΣ İx\x0b\x0cy\u2028z"]
    tokenizer = Tokenizer.from_file(PATH)
    rows = pack_documents(frame(spark, texts), PATH, sequence=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and 0 < r.length <= 256
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r.length for r in rows) > 0.9 * 256 * len(sequences)


def test_patterns_hold_the_histogram():
    rng = Random(1)
    for lengths in ([rng.choice([2048, rng.randint(1, 2048)]) for _ in range(20_000)], [1000] * 7 + [3] * 5000, [1], []):
        packed = Counter()
        for count, pattern in packing_patterns(Counter(lengths)):
            assert count > 0 and sum(pattern) <= 2048
            for length in pattern:
                packed[length] += count
        assert packed == Counter(lengths)


def test_repeated_rows_and_no_rows(spark):
    df = frame(spark, ["same text"] * 5 + [None], [1, 1, 1, None, None, 2])
    rows = pack_documents(df, PATH).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 6
    assert pack_documents(df.limit(0), PATH).count() == 0

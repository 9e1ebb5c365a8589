import re

import numpy as np
import xxhash
from corpus import frame, mixed_texts

from erpstar.llm.components import connected_components
from erpstar.llm.simhash import near_duplicate_groups, near_sets


def plain_fingerprint(text, k=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(count, links):
    root = list(range(count))
    for a, b in links:
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    for i in range(count):
        root[i] = root[root[i]]
    return root


def test_groups_equal_all_pairs(spark):
    texts = mixed_texts()
    prints = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = roots(len(texts), near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}


def test_repeated_rows_and_missing_ids(spark):
    df = frame(spark, ["one two three four five"] * 3 + [None, "other words are here now"], [7, 7, None, None, None])
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(df).collect()) == [
        (0, 0), (0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_trees_find_every_near_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 2000), dtype=np.uint64), axis=0)
    prints = np.unique(centres[rng.integers(0, 40, 2000)] ^ flips)
    rng.shuffle(prints)
    shard = np.sort(rng.integers(0, 5, len(prints)))
    near = np.argwhere((np.bitwise_count(prints[:, None] ^ prints) <= 4) & (shard[:, None] == shard))
    assert near_sets(shard, prints, 4).tolist() == roots(len(prints), near.tolist())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    got |= {r: r for r in got.values()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}

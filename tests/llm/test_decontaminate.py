from random import Random

import numpy as np
from corpus import frame, mixed_texts, sentence

from erpstar.llm.decontaminate import fewest_edits, find_leaks, without_leaks


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_leaks_with_and_without_edits(spark):
    rng = Random(18)
    items = [sentence(rng, 20) for _ in range(12)] + ["short", None, ""]
    texts, expected = mixed_texts(8), set()
    for i, item in enumerate(items[:12]):
        around = sentence(rng, rng.randint(0, 200))
        edited = list(item)
        for _ in range(i % 4):
            edited[rng.randrange(len(edited))] = "q"
        expected.add((len(texts), i))
        texts.append(f"{around} {''.join(edited).upper() if i % 2 else ', '.join(''.join(edited).split())}. {around}")
        # Half of a passage is no leak.
        texts.append(around + item[:len(item) // 2] + " other words")
    documents = frame(spark, texts)
    found = find_leaks(documents, benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.doc_id for r in without_leaks(documents, benchmark(spark, items)).collect()} == (
        set(range(len(texts))) - {d for d, _ in expected})
    assert find_leaks(documents, benchmark(spark, items).limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark(spark, items)).count() == 0


def test_leaks_that_lack_characters_at_the_edge_of_a_document(spark):
    item = sentence(Random(3), 30)
    first, last = item.index(" ") + 1, item.rindex(" ")
    around = sentence(Random(4), 50)
    # Passages damaged on purpose: a character or a word is missing.
    damaged = [item[1:], item[first:], item[:3] + item[4:], item[:-1], item[:last], item[:-4] + item[-3:]]
    inner = item[:first] + item[item.index(" ", first) + 1:], item[:item.rindex(" ", 0, last)] + item[last:]
    texts = [t for d in [*damaged, *inner] for t in (d, f"{d} {around}", f"{around} {d}")]
    found = find_leaks(frame(spark, texts), benchmark(spark, [item])).collect()
    assert {r.doc_id for r in found} == set(range(len(texts)))


def test_short_passages_are_found_as_whole_words(spark):
    items = ["Who wrote Emma?", "wrote", "?!", ""]
    texts = ["who wrote emma", "Asked: who wrote\nEmma? Austen", "who wrote emmas", "he who wrotes emma", "who", "wrote emma", "who wrote ema"]
    found = find_leaks(frame(spark, texts).coalesce(1), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 0, 0), (1, 0, 0)} | {(i, 1, 0) for i in (0, 1, 2, 5, 6)}


def full_table(passage, region):
    """The least edits between the passage and any stretch of the region."""
    cost = np.zeros(len(region) + 1, int)
    steps = np.arange(len(region) + 1)
    for char in passage:
        new = np.append(cost[0] + 1, np.minimum(cost[:-1] + (np.array(region) != char), cost[1:] + 1))
        cost = np.minimum.accumulate(new - steps) + steps
    return int(cost.min())


def test_leaks_equal_aligning_every_passage_with_every_text(spark):
    rng = Random(9)
    items = [sentence(rng, n) for n in (3, 4, 4, 5, 6, 8, 11, 15, 22, 40)]
    texts = []
    for item in items * 12:
        letters = list(item)
        for _ in range(rng.randint(0, 5)):
            i = rng.randrange(len(letters))
            letters[i:i + rng.randint(0, 2)] = rng.choice(["", "x", "q"])
        texts.append(" ".join([sentence(rng, rng.randint(1, 9)), "".join(letters), sentence(rng, rng.randint(1, 9))]))
    codes = lambda text: [ord(c) for c in " ".join(text.split())]
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = full_table(codes(item), codes(text))
            if edits <= int(0.07 * len(item)):
                expected[d, i] = edits
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(frame(spark, texts), benchmark(spark, items)).collect()}
    assert len(expected) > 40 and found == expected


def test_long_texts_of_one_letter(spark):
    items, texts = ["a" * 200, "a" * 150 + "b" * 50], ["a" * 1_000_000, "a" * 199, "b" * 100]
    found = find_leaks(frame(spark, texts), benchmark(spark, items)).collect()
    assert {tuple(r) for r in found} == {(0, 0, 0), (1, 0, 1)}


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        passage, before, after = (rng.integers(1, 4, n) for n in (30, rng.integers(0, 4), rng.integers(0, 4)))
        inner = np.delete(passage, rng.integers(0, 30, rng.integers(0, 3)))
        region = np.concatenate([before, inner, after])
        for most in (1, 10):
            assert fewest_edits(passage, region, most) == min(full_table(passage, region), most + 1)

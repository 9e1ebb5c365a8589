import math
from collections import Counter

import pytest
from corpus import frame, mixed_texts
from pyspark.sql import functions as F

from erpstar.llm import katz
from erpstar.llm.katz import score_texts, train_katz


def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split() + [None]


def plain_model(texts):
    """The same model, with probabilities worked out one by one."""
    words, pairs = Counter(), Counter()
    for t in texts:
        seq = tokens(t)
        words.update(seq)
        pairs.update(zip([None, *seq], seq))

    def kept(counts):
        of = Counter(counts.values())
        last = 6 * of[6] / max(of[1], 1)
        def share(r):
            if r > 5:
                return 1.0
            d = ((r + 1) * of[r + 1] / (r * max(of[r], 1)) - last) / (1 - last) if last < 1 else 0
            return d if 0 < d < 1 else (r - 0.5) / r
        return {k: c * share(c) for k, c in counts.items()}

    n = sum(words.values())
    own = {w: c / n for w, c in kept(words).items()}
    unknown = max(1 - sum(own.values()), 0.5 / (n + 1))
    scale = (1 - unknown) / sum(own.values())
    own = {w: p * scale for w, p in own.items()}
    joint = kept(pairs)

    def probability(history, word):
        after = {w: k for (h, w), k in joint.items() if h == history}
        total = max(words[history], sum(after.values()) + 0.5) if after else 1
        if word in after:
            return after[word] / total
        left = 1 - sum(after.values()) / total
        return own.get(word, unknown) * left / (1 - sum(own[w] for w in after))

    return words, probability


@pytest.mark.parametrize("slot_bits", [20, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, slot_bits):
    # With 8 slots nearly all words and pairs are joined instead of looked up.
    monkeypatch.setattr(katz, "WORD_SLOT_BITS", slot_bits)
    monkeypatch.setattr(katz, "PAIR_SLOT_BITS", slot_bits)
    texts = mixed_texts(6)[:-2]
    learnt = [t for i, t in enumerate(texts) if i % 5]
    words, probability = plain_model(learnt)
    n, v = sum(words.values()), len(words)
    documents = frame(spark, texts)
    model = train_katz(documents.where(F.col("doc_id") % 5 != 0))
    assert model.tokens == n
    got = {r.doc_id: r for r in score_texts(documents, model).collect()}
    told = {r.doc_id: r.score for r in score_texts(documents, model, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(told) == len(texts)
    assert all(math.isclose(told[i], got[i].score, rel_tol=1e-9) for i in got)
    for i, text in enumerate(texts):
        seq = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(seq), sum(w in words for w in seq))
        assert math.isclose(got[i].base_score, sum(math.log10((words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in seq), rel_tol=1e-9)
        if i % 7 == 0:
            assert math.isclose(got[i].score, sum(math.log10(probability(h, w)) for h, w in zip([None, *seq], seq)), rel_tol=1e-9)


def test_probabilities_after_a_word_add_up_to_one(spark):
    texts = ["a b a c a b d", "b a d a", "c a b"]
    model = train_katz(frame(spark, texts))
    # P(h w) is P(h|start) P(w|h) P(end|w), and P(h) is P(h|start) P(end|h).
    words = ["a", "b", "c", "d", "never"]
    asked = [*words, *(f"{h} {w}" for h in words for w in words)]
    score = dict(zip(asked, (r.score for r in score_texts(frame(spark, asked), model).orderBy("doc_id").collect())))
    end = {w: plain_model(texts)[1](w.encode(), None) for w in words}
    start = {w: 10 ** score[w] / end[w] for w in words}
    for h in words[:-1]:
        assert math.isclose(sum(10 ** score[f"{h} {w}"] / start[h] / end[w] for w in words) + end[h], 1, rel_tol=1e-9)


def test_a_pair_seen_once_has_its_own_probability(spark):
    model = train_katz(frame(spark, ["blue fox"] + ["red hen"] * 4))
    fox, hen = (r.score for r in score_texts(frame(spark, ["blue fox", "blue hen"]), model).orderBy("doc_id").collect())
    assert fox > hen


def test_repeated_rows_and_an_empty_corpus(spark):
    documents = frame(spark, ["a b a b", "a b a b", "a b a b", None], [1, 1, None, None])
    rows = score_texts(documents, train_katz(documents)).collect()
    assert len(rows) == 4 and len({round(r.score, 9) for r in rows if r.n_tokens == 5}) == 1
    nothing = documents.limit(0)
    assert all(math.isfinite(r.score) for r in score_texts(documents, train_katz(nothing)).collect())
    assert score_texts(nothing, train_katz(documents)).count() == 0

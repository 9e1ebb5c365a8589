"""Small invented documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba do ki lu me no pa ri su te vo zi".split() for b in "l m n r s t ka mo".split()]


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def mixed_texts(seed=1):
    """Random texts with copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    lines = [sentence(rng, rng.randint(1, 30)) for _ in range(60)]
    texts = ["\n".join(rng.choice(lines) if rng.random() < 0.3 else sentence(rng, rng.randint(1, 30))
                       for _ in range(rng.randint(1, 8))) for _ in range(60)]
    for i in range(0, 20):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += texts[:10]
    texts += [None, "", "", " \t\n\x0b", "a", "a a a a a a", "É é　x | y\ny\ny", "A\r\nb\x1cc", "\U0001f600 ok",
              " ".join(["long"] * 5000), sentence(rng, 20000)]
    return texts

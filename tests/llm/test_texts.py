import re

from corpus import frame, mixed_texts

from erpstar.llm.quality import quality_verdicts, train_quality

SPACE = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(SPACE, text or "")
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {t for t in set(threes) if threes.count(t) > 1} if len(threes) < 6000 else set()
    if len(set(threes)) == 1 and len(threes) > 1:
        often = set(threes)
    covered = {i + k for i, t in enumerate(threes) if t in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
    n = len(words)
    return (n, sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_counts_equal_a_plain_reading(spark):
    texts = mixed_texts()[:-1]
    got = {r.doc_id: tuple(r)[5:11] for r in quality_verdicts(
        frame(spark, texts).select("doc_id", "lang", "source", "n_chars", "text"), None).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_classifier_tells_held_out_rows_apart(spark):
    # Invented texts: good ones are plain words, bad ones carry symbols.
    from random import Random

    from corpus import sentence
    rng = Random(5)
    texts = [sentence(rng, 80) if i % 3 else " ".join(w + "%%" for w in sentence(rng, 80).split()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (3, None), (1, 1)],
                                   "doc_id long, quality int")
    documents = frame(spark, texts).withColumnRenamed("lang", "kept")
    model = train_quality(documents, labels)
    got = {r.doc_id: r.kept for r in quality_verdicts(documents, model).collect()}
    assert sum(got[i] == (i % 3 > 0) for i in range(300, 400)) >= 98
    assert train_quality(documents, labels.limit(0)) is None
    assert quality_verdicts(documents.limit(0), None).count() == 0

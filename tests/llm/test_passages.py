from corpus import frame, mixed_texts

from erpstar.llm.passages import remove_repeated_passages


def plainly(texts, ids, window=13):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in zip(ids, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in zip(ids, words):
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return sorted(out)


def test_passages_equal_all_windows(spark):
    texts = mixed_texts(2)
    assert sorted(map(tuple, remove_repeated_passages(frame(spark, texts)).collect())) == plainly(texts, range(len(texts)))


def test_a_very_common_passage_and_repeated_ids(spark):
    common = " ".join(f"w{i}" for i in range(20))
    texts = [f"x{i} {common} y{i}" for i in range(60)] + ["other text", common]
    ids = [i // 2 for i in range(60)] + [3, 3]
    assert sorted(map(tuple, remove_repeated_passages(frame(spark, texts, ids)).collect())) == plainly(texts, ids)
    assert remove_repeated_passages(frame(spark, texts, ids).limit(0)).count() == 0
    unnamed = remove_repeated_passages(frame(spark, [common, common], [None, 1])).collect()
    assert [r.n_removed for r in unnamed] == [0, 0]

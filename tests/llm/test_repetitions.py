from random import Random

from corpus import frame, mixed_texts

from erpstar.llm.repetitions import collapse_repetitions


def runs_by_definition(words):
    """All runs by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    rows = collapse_repetitions(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = runs_by_definition(words)
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        assert r.text == collapsed(words, runs)


def periodic(rng):
    """Words from a small set, with stretches that repeat, some inside others."""
    words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 4)):
        if words:
            i = rng.randrange(len(words))
            part = words[i:i + rng.randint(1, 25)]
            times = rng.randint(1, 6)
            words[i:i] = (part * times)[:rng.randint(1, len(part) * times)]
        words += [rng.choice("abcdefghxyz") for _ in range(rng.randint(0, 5))]
    return " ".join(words)


def test_runs_equal_the_definition(spark):
    rng = Random(4)
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    morse = "".join("ab"[bin(i).count("1") & 1] for i in range(1500))
    check(spark, [periodic(rng) for _ in range(1500)] + [" ".join(fibonacci[-1]), " ".join(morse), " ".join(morse * 2)])


def test_odd_texts(spark):
    texts = [t if t is None or len(t) < 20000 else " ".join(t.split()[:900]) for t in mixed_texts(3)]
    check(spark, texts + ["x\n" * 11, "x\t" * 12, "x y " * 6, "x y " * 5 + "x", "　a b " * 7])


def test_a_long_text_of_one_word(spark):
    row = collapse_repetitions(frame(spark, ["no\x0b" * 300_000 + "end"])).first()
    assert ([tuple(r) for r in row.runs], row.text) == ([(0, 300_000, 1)], "no end")


def test_repeated_rows_and_no_rows(spark):
    df = frame(spark, ["a b " * 6] * 3, [1, 1, None]).selectExpr("*", "1 as runs", "2 as start")
    assert [r.text for r in collapse_repetitions(df).collect()] == ["a b"] * 3
    assert collapse_repetitions(df.limit(0)).count() == 0

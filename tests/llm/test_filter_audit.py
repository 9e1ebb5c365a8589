from itertools import permutations

from corpus import frame, mixed_texts
from pyspark.sql import functions as F

from erpstar.llm import filter_audit
from erpstar.llm.filter_audit import audit_filters
from erpstar.llm.jobs import text_filters


def failures(rows):
    """The letters of the filters that each row fails, by their definition."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        same = [j for j, t, _ in rows if (t or "") == text and j is not None]
        out.append(fails | ({"E"} if i is not None and i > min(same) else set()))
    return out


def audited(rows, good, toxic):
    fails, parts, out = failures(rows), {s or "" for *_, s in rows}, {}
    shapley = dict.fromkeys(((p, f) for p in parts for f in "ABCDE"), 0)
    for part in parts:
        mine = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                removed = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in f for _, f in mine) - len(removed), sum(f == {letter} for _, f in mine),
                    sum(i in good for i in removed), sum(i in toxic for i in removed)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def check(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(3)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(docs, F.coalesce("source", F.lit("")), text_filters(), "E", table).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert len(got) == len(found)
    assert got == audited(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})


def test_counts_equal_applying_every_order(spark):
    texts = [t for t in mixed_texts(5) for _ in range(2)] + ["A b", "many WORDS & more " * 90, "x" * 50] * 3
    rows = [(i * 7 % 401, t, (None, "", "web", "news")[i % 4]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 401, 3)] + [(3, 1, 1), (3, 1, 1), (None, 1, 1), (9, None, None)]
    check(spark, rows, labels)


def test_repeated_and_missing_ids(spark):
    check(spark, [(1, "a", "s"), (1, "a", "s"), (1, "b", "s"), (None, "a", "s"), (None, "a", "s"), (2, "b", "s"), (5, "", "s"), (4, None, "t")], [(1, 1, 0)])


def test_crowded_sketch_loses_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_CELL_BITS", 4)
    check(spark, [(i, f"text {i % 40}", "s") for i in range(60)], [])


def test_no_rows(spark):
    docs = frame(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, F.col("source"), text_filters(), "E", labels).count() == 0

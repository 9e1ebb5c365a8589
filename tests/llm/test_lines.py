import os
import re
from random import Random

from corpus import frame, mixed_texts, sentence

from erpstar.llm.lines import removed_lines, repeated_lines, without_repeated_lines
from erpstar.session import checkpoint_root


def plainly(texts, t=0.8):
    lines = [(i, n, frozenset(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))))
             for i, text in enumerate(texts) for n, line in enumerate((text or "").split("\n"))]
    gone = {i: [] for i in range(len(texts))}
    seen = []
    for i, n, words in lines:
        if words:
            if any(len(words & w) >= t * len(words | w) - 1e-9 for w in seen):
                gone[i].append(n)
            seen.append(words)
    return gone


def near_texts():
    """One crowd of lines that differ in a few words, near the threshold."""
    rng = Random(4)
    base = [sentence(rng, 1) + str(i) for i in range(30)]
    out = []
    for i in range(80):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(30)] = f"new{rng.randrange(40)}"
        out.append(" ".join(words) + "\n" + sentence(rng, 3))
    return out


def test_lines_equal_all_pairs(spark):
    for texts in (mixed_texts(3), near_texts()):
        got = {r.doc_id: r.removed for r in removed_lines(frame(spark, texts)).collect()}
        assert got == plainly(texts)


def test_texts_without_the_lines(spark):
    texts = mixed_texts(3)
    gone = plainly(texts)
    got = {r.doc_id: r for r in without_repeated_lines(frame(spark, texts).withColumnRenamed("source", "marks_of")).collect()}
    for i, text in enumerate(texts):
        assert got[i].text == (None if text is None else "\n".join(
            x for n, x in enumerate(text.split("\n")) if n not in gone[i]))
        assert got[i].marks_of == "made up"


def test_odd_rows(spark):
    df = frame(spark, ["same words here", "same words here", "same words here", None], [None, 2, 2, 5])
    assert sorted((r.doc_id or 0, r.removed) for r in removed_lines(df).collect()) == [(0, []), (2, []), (2, []), (5, [])]
    assert removed_lines(df.limit(0)).count() == 0


def test_only_the_result_stays_on_disk(spark):
    folder = f"{checkpoint_root(spark)}/lines"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = repeated_lines(frame(spark, near_texts()))
    assert len(set(os.listdir(folder)) - before) == 1
    assert found.count()

from corpus import frame
from pyspark.sql import functions as F

from erpstar.llm.language import learn_profiles, predict_language

TALK = {"en": "the house and the water that was there when they went over the hill with some of the others",
        "de": "das haus und das wasser das dort war als sie mit einigen der anderen über den hügel gingen",
        "fr": "la maison et l'eau qui était là quand ils sont passés sur la colline avec quelques autres"}


def test_languages_of_unseen_texts(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(TALK.items())]
    profiles = learn_profiles(spark.createDataFrame([*rows, (9, None, "en"), (10, "x", None)], "doc_id long, text string, lang string"))
    assert set(profiles) == set(TALK)
    texts = ["they were over there with the others", "sie waren mit den anderen dort", "ils étaient là avec les autres",
             None, "", "12 !?", "x" * 100_000]
    got = {r.doc_id: r for r in predict_language(frame(spark, texts).withColumnRenamed("lang", "score"), profiles).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0


def test_letters_beyond_the_first_planes(spark):
    rows = [("\U00020000\U00030000", "han"), ("\U00020001\U0002f800", "other"), ("word", "en")]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in predict_language(frame(spark, ["\U00020000", "\U00020001", "\U0001f600"]), profiles).collect()}
    assert got == {0: "han", 1: "other", 2: "und"}


def test_out_of_place_distance(spark):
    """Against ranks counted and compared one by one."""
    from collections import Counter
    text = TALK["en"]

    def order(t):
        words = ["".join(c if c.isalpha() else " " for c in w) for w in t.lower().split(" ")]
        padded = " " + " ".join(" ".join(words).split(" ")) + " "
        grams = Counter()
        for i, c in enumerate(padded):
            if c != " ":
                grams.update([(0, c), (2, padded[i - 1:i + 2])])
            if i + 1 < len(padded) and padded[i:i + 2] != "  ":
                grams[1, padded[i:i + 2]] += 1
        key = lambda g: (g[0], *[0 if c == " " else ord(c) for c in g[1]])
        return sorted(grams, key=lambda g: (-grams[g], key(g)))

    profiles = learn_profiles(spark.createDataFrame([(text, "en")], "text string, lang string"), ranks=40)
    other = "when they were there"
    profile, own = order(text)[:40], order(other)[:40]
    away = sum(abs(profile.index(g) - i) if g in profile else 40 for i, g in enumerate(own))
    got = predict_language(frame(spark, [other]), profiles, ranks=40).first()
    assert abs(got.score - (1 - away / (40 * len(own)))) < 1e-9


def test_nothing_to_learn_from(spark):
    empty = frame(spark, ["some text"]).where(F.lit(False))
    assert learn_profiles(empty) == {}
    assert predict_language(frame(spark, ["some text"]), {}).first().lang_pred == "und"
    assert predict_language(empty, {}).count() == 0

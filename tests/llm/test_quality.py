from random import Random

from corpus import frame, sentence

from erpstar.llm.quality import quality_verdicts, train_quality, train_toxicity


def test_toxic_documents_labelled_good_are_rejected(spark):
    """Invented documents; made-up words stand for insults."""
    rng = Random(5)
    texts = [sentence(rng, 200) for _ in range(300)]
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] += f" Xyzzy{rng.choice(['', 's', 'ish'])} {sentence(rng, 60)}"
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int")
    model = train_toxicity(documents, labels)
    rows = quality_verdicts(documents, train_quality(documents, labels), model).collect()
    assert {r.doc_id for r in rows if not r.kept} == toxic
    assert train_toxicity(documents, labels.drop("toxic")) is None

from random import Random

import corpus_pipeline
from corpus import frame, mixed_texts, sentence


def test_stages_keep_clean_documents(spark, tmp_path):
    """Invented documents: clean ones, copies of them, leaks, and junk."""
    rng = Random(9)
    clean = [sentence(rng, 120) for _ in range(40)]
    items = [sentence(rng, 25) for _ in range(3)]
    texts = clean + clean[:10] + [f"{sentence(rng, 80)} {i} {sentence(rng, 80)}" for i in items] + mixed_texts(9)[-11:]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert set(range(40)) <= kept
    assert not kept & {50, 51, 52}
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in sequences.collect()} == kept
    assert len(corpus_pipeline.one_of_each_group(spark, docs.union(docs), "").collect()) == docs.count()
    odd = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, str(tmp_path)).count() == 0

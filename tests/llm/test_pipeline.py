"""The corpus pipeline over a small made-up folder of tables."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    rng = random.Random(11)

    def clean(n=60):
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(n))

    texts = [clean() for _ in range(300)]
    item = clean(40)
    toxic = [clean() + f" rude{i % 3} rude{(i + 1) % 3}" for i in range(90)]
    long = clean(9000)
    near = long.replace(" a", " b", 1)
    odd = [None, "", texts[0].replace(" ", "  "), item, long, near]
    rows = [(i, t, "en", "made-up", len(t or ""), True) for i, t in enumerate([*texts, *toxic, *odd])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept boolean")
    documents.repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(300 <= i < 390)) for i in range(390) if i % 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == documents.columns, name
    kept = sorted(r["doc_id"] for r in docs.collect())
    assert len(set(range(300)) - set(kept)) <= 3
    assert len(set(range(300, 390)) & set(kept)) <= 3
    assert [i for i in kept if i >= 390] == [390, 394]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r["doc_id"] for r in packed.where("piece = 0").collect()) == kept

"""Toxic texts here are harmless invented words: "grobnak" stands for an insult."""

import random

import corpus_pipeline


def test_stages_drop_toxic_and_copied_documents_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(60)), "abc"[i % 3]) for i in range(300)]
    toxic = {i for i, _, _ in rows if i % 4 == 0}
    rows = [(i, f"grobnak {text}" if i in toxic else text, source) for i, text, source in rows]
    copies = [(1000 + i, text, source) for i, text, source in rows if i % 10 == 1]
    spark.createDataFrame(rows + copies + [(2000, None, None), (2001, "", "a")],
                          "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i, _, _ in rows],
                          "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & toxic and not ids & {i for i, _, _ in copies}
    assert len(ids) > 0.5 * (len(rows) - len(toxic))
    assert all(r.length == r.doc_tokens for r in packed)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

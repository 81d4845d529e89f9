"""The whole corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    random.seed(10)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(random.choices(words, k=120)) for _ in range(60)]
    docs = [(i, text) for i, text in enumerate(texts)]
    docs += [(100 + i, texts[i]) for i in range(5)]  # exact copies: the larger id stays
    docs += [(200 + i, texts[10 + i] + " end") for i in range(5)]  # near copies: the smaller id stays
    docs += [(300 + i, "you idiot " * 3 + " ".join(random.choices(words, k=60))) for i in range(20)]
    docs += [(None, "a text without an id " * 8), (400, None)]
    labels = [(i, 0) for i in range(60)] + [(300 + i, 1) for i in range(20)] + [(None, 0)]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, t) for i, t in labels], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(5, 60), *range(100, 105), None, 400}
    used = {}
    for r in packed:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The whole cleaning run on the small tables, and each stage on documents without rows."""

import corpus_pipeline as cp


def test_stages_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in cp.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns
        assert stage(spark, docs.limit(0), sf_small).count() == 0
        assert 0.6 * docs.count() < left.count() <= docs.count()
    tokens = cp.run(spark, sf_small)
    assert 0.4 * docs.count() < tokens.count() < docs.count()
    assert tokens.where("octet_length(ids) != 4 * n_tokens").count() == 0


def test_leaks_are_told_by_text_and_not_by_id(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("length(text) > 40").first()["text"]
    rows = [(None, f"before {item} after"), (None, "clean"), (1, item), (1, "clean too"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, key string")
    left = cp.drop_contaminated(spark, docs, sf_small)
    assert left.columns == docs.columns
    assert {r[:2] for r in map(tuple, left.collect())} == {rows[1], *rows[3:]}

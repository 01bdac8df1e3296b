from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents


def test_stages_keep_the_columns_and_odd_rows(spark, scratch):
    docs = documents(spark, ODD_TEXTS)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, scratch)
        assert done.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(done.collect(), docs.schema)
    # Nulls and "" are one text, "one" and "One" another; the repeated row goes too.
    assert sorted(str(r.doc_id) for r in docs.collect()) == sorted(map(str, [2, 3, 5, 6, 7, 8, 9, 10, None]))


def test_stages_keep_columns_of_any_name(spark, scratch):
    """Equal texts without ids, beside columns that carry names which the stages might use for themselves."""
    names = ["_id", "_text", "_spans", "id", "text_key", "spans", "row", "kept"]
    texts = [(None, "twin"), (None, "twin"), (None, "TWIN"), (1, "b"), (2, "B"), (3, "write to a.b@example.com")]
    rows = [(i, t, len(t), *names) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, scratch)
        assert done.columns == docs.columns
        docs = spark.createDataFrame(done.collect(), docs.schema)
    found = docs.collect()
    assert sorted(str(r.doc_id) for r in found) == ["2", "3", "None"]
    assert all(tuple(r)[3:] == tuple(names) and len(r.text) == r.n_chars for r in found)
    assert not any("@" in r.text for r in found)


def test_whole_run(spark, small_dir):
    batches = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = {r.doc_id: r.text for r in batches.collect()}
    assert 0.7 * docs.count() < len(kept) < docs.count()
    assert len(set(t.lower() for t in kept.values())) == len(kept)
    assert not any("@mail" in t for t in kept.values())


def test_quality_threshold_comes_from_all_labels(spark, scratch):
    # Labels that no feature explains, more of them than 3,000 of either kind.
    docs = documents(spark, [(i, f"{'word ' * (i % 97)}{i * 7919 % 10_007} end") for i in range(9000)])
    labels = docs.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 10 < 4, 0, 1) as quality")
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, scratch).count()
    assert abs(kept - labels.filter("quality = 1").count()) <= 1

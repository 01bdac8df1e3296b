from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import language


def test_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, language.fit_centroids(docs.filter(~held_out)))
    rows = found.join(docs.filter(held_out).select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    texts = [(50, "the cat and the dog sat on the mat"), (51, "der Hund und die Katze auf der Matte"), (52, "12 34 !?"), (53, "漢字")]
    docs = documents(spark, ODD_TEXTS + texts).withColumn("lang", F.when(F.col("doc_id") == 51, "de").when(F.col("doc_id") == 50, "en"))
    model = language.fit_centroids(docs)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert found[50].lang_pred == "en" and found[51].lang_pred == "de"
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3, 52))
    assert found[53].lang_pred in ("en", "de") and found[53].rejected
    assert language.identify(docs, model).count() == len(ODD_TEXTS) + len(texts)


def test_without_languages_everything_is_undetermined(spark):
    docs = documents(spark, [(1, "text")]).withColumn("lang", F.lit(None).cast("string"))
    assert language.fit_centroids(docs) is None
    assert language.identify(docs, None).first().lang_pred == "und"
    assert language.identify(documents(spark, []), None).count() == 0

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import quality


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def test_preferences_are_learned():
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(600, 5))
    value = rows @ [2.0, -1.0, 0.0, 0.0, 0.5]
    weights = quality.fit_preferences(rows[value > 0], rows[value <= 0], pairs=4000)
    assert ((rows @ weights > 0) == (value > 0)).mean() > 0.95


def test_held_out_labels(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    ranking = quality.fit_ranking(docs, labels.filter(~held_out()))
    rows = quality.score_quality(docs, ranking).join(labels.filter(held_out()), "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert np.concatenate([good >= 0.5, bad < 0.5]).mean() > 0.93


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(4, 1), (6, 0), (6, 0), (7, None), (None, 1), (99, 0)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(docs, quality.fit_ranking(docs, labels)).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    none = quality.fit_ranking(docs, labels.filter("false"))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.keep_good(docs, none).count() == len(ODD_TEXTS)
    assert quality.keep_good(docs, none).columns == docs.columns
    assert quality.score_quality(documents(spark, []), none).count() == 0


def test_every_labelled_text_counts(spark):
    # More texts than one task describes at once. Bad ones are of many kinds, and one in 400 shouts.
    texts = [(i, "A CALM SENTENCE" if i % 400 == 7 else "12 34 56 78" if i % 2 else "a calm sentence") for i in range(16_000)]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "if(text = 'a calm sentence', 1, 0) as quality")
    ranking = quality.fit_ranking(docs, labels)
    scored = docs.join(quality.score_quality(docs, ranking), "doc_id").join(labels, "doc_id")
    assert scored.filter("(score >= 0.5) <> (quality = 1)").count() == 0
    seen = quality._summed(quality._examples(docs, labels), quality._moments)
    assert seen[:, 0, 0].tolist() == [8000, 8000]


def test_threshold_rejects_as_many_texts_as_are_bad(spark):
    # Labels that no feature explains: the scores overlap, and their quantile alone decides.
    texts = [(i, f"{'word ' * (i % 97)}{i * 7919 % 10_007} end") for i in range(9000)]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 10 < 3, 0, 1) as quality")
    rejected = quality.score_quality(docs, quality.fit_ranking(docs, labels)).filter("score < 0.5").count()
    assert abs(rejected - labels.filter("quality = 0").count()) <= 1

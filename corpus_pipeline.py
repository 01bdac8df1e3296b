"""Prepare a document corpus for training: filter, de-duplicate, mask and batch it.

Every stage works on all that the one before kept, and is written as Parquet to the shared
checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import exact_dedup, ngram_join, packing, pii, quality
from transitlake.llm.groups import maybe_among, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a ranking learned from the ``labels`` table rejects."""
    ranking = quality.fit_ranking(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, ranking)


def _apart(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its ``doc_id`` and a hash of its text, so that no column of the table can clash."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id of every group of equal texts, and one of its repeated rows.

    Null texts equal empty ones. Of equal texts without any id one stays.
    """
    found = exact_dedup.exact_duplicates(docs).select(F.col("doc_id").alias("id"), "text_key", "kept")
    dropped = found.filter(~F.col("kept")).select("id", "text_key").distinct()
    repeated = found.groupBy("id", "text_key").count().filter("count > 1").select("id", "text_key")
    rows = _apart(docs)
    # Only rows that may have to go are shuffled.
    doubtful = maybe_among(dropped.unionByName(repeated), "id", "text_key")
    same = rows["id"].eqNullSafe(dropped["id"]) & (rows["text_key"] == dropped["text_key"])
    checked = rows.filter(doubtful).join(dropped, same, "left_anti").dropDuplicates(["id", "text_key"])
    return rows.filter(~doubtful).unionByName(checked).select("row.*")


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked by five-word shingles (80 %).

    Rows without an id, null texts and texts without words link with nothing and stay; rows that repeat an id stay or go together.
    """
    groups = ngram_join.similar_groups(docs, words=5, percent=80)
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("id")).distinct()
    others = stored(others, "similar-ids")
    doubtful = maybe_among(others, "id")
    rows = _apart(docs)
    checked = rows.filter(doubtful).join(others, "id", "left_anti")
    return rows.filter(~doubtful).unionByName(checked).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind. Null texts stay null, and repeated rows are all masked."""
    spans = pii.personal_data(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    spans = stored(spans.select(F.col("doc_id").alias("id"), "text_key", "spans"), "spans")
    rows = _apart(docs)
    doubtful = maybe_among(spans, "id", "text_key")
    same = rows["id"].eqNullSafe(spans["id"]) & (rows["text_key"] == spans["text_key"])
    marked = rows.filter(doubtful).join(spans, same, "left").select("row", "spans")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(pii.mask(F.col("row.text"), F.col("spans")))
    masked = marked.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        n_chars = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        masked = masked.select(F.col("row").withField("n_chars", n_chars).alias("row"))
    return rows.filter(~doubtful).select("row.*").unionByName(masked.select("row.*"))


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the texts into batches of similar length; a token is a UTF-8 byte, and one ends each text."""
    sized = docs.select("doc_id", "text", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("n_tokens"))
    return packing.pack(sized, token_budget=131_072, buckets=16, carry=("text",))


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_equal_texts),
    ("similar texts", drop_similar_texts),
    ("personal data", mask_personal_data),
    ("batches", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the batches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

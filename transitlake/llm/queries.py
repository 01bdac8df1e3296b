"""The corpus operators applied to the tables of a folder, with production parameters.

Each job takes ``(spark, folder)`` and reads all rows and whole texts of ``documents``
(``doc_id``, ``text``, ``lang``) or ``embeddings`` (``vec_id``, ``embedding``, ``label``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import embedding_join, exact_dedup, language, lines, ngram_join, packing, periodic, phrases, pii, quality, sharding, tokens, urls

RANKS = "byte_bpe_50k.tiktoken"

# Which web addresses to read: the longest rule that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold of each document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into training batches of similar length for a byte-level model (one token per
    UTF-8 byte and one that ends the text), 131,072 tokens to a batch, in 16 optimal length buckets."""
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("n_tokens"))
    return packing.pack(sized, token_budget=131_072, buckets=16)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts per fixed kind, all spans, and a digest of the fixed ones."""
    found = pii.personal_data(_table(spark, folder, "documents"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != pii.FOUND)
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name one."""
    docs = _table(spark, folder, "documents")
    model = language.fit_centroids(docs.filter(_fold(5) != 0))
    return language.identify(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 90 % of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return lines.remove_repeats(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label linked by a cosine of at least 0.93."""
    return embedding_join.near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count and digests of both."""
    ranks = tokens.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = tokens.encode(_table(spark, folder, "documents"), ranks)
    return tokens.decode(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 16 and among 17, by its id alone, with its place in the shard."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, ranked by preferences among two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ranking = quality.fit_ranking(docs, labels.filter(_fold(3) != 1))
    return quality.score_quality(docs, ranking).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group whose texts are equal once A-Z are lower-cased."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one with most repeats, and digests of all runs and
    of the text with one period of each run left."""
    found = periodic.collapse_runs(docs)
    # Products, not quotients: the longest in periods, and the first of several.
    more = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", more).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose parts occur together most beyond chance."""
    return phrases.collocations(_table(spark, folder, "documents"), top=2000)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to read each page, by rules on its address or by the spelling of accepted and rejected ones."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)

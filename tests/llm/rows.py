"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Extra columns carry the names that operators give to their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component string, shard string, digest string, key int, tokens string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", None, 0, "x", "x", "x", 1, "x") for i, t in texts], SCHEMA)


ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, "One"),
    (6, "one two three four five six"),
    (7, "word " * 30_000),
    (8, "x" * 100_000),
    (9, "ß é 漢字   😀 tail"),
    (9, "ß é 漢字   😀 tail"),
    (10, "ties ties ties ties"),
    (None, "no id"),
    (None, None),
]

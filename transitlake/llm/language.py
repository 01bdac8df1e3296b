"""Language identification by the nearest of several centroids per language.

A text is its byte n-gram counts, weighted by inverse document frequency and scaled to
length 1. Each language has a few centroids, found by spherical k-means, because its texts
form several groups (prose, lists, capitals). The nearest centroid by cosine names the
language; a text too far from it for that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.texts import LOWER, ngram_counts, slices

# Hashed columns for n-grams of 1, 2 and 3 bytes.
BUCKETS = {1: 256, 2: 1024, 3: 2048}
COLUMNS = sum(BUCKETS.values())
# Texts per language that the centroids are fitted on; document frequencies count all texts.
SAMPLE = 1000
CENTROIDS = 4
# Share of a language's own fitting texts that lie beyond its rejection distance.
REJECTED_SHARE = 0.005


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lowered = LOWER[data]
    # Only letters and blanks tell languages apart: digits and marks read as blanks.
    lowered = np.where((lowered >= 97) & (lowered <= 122) | (lowered >= 128), lowered, np.uint8(32))
    return np.hstack([ngram_counts(lowered, offsets, size, buckets) for size, buckets in BUCKETS.items()])


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = (np.sqrt(counts) * weights).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Centroids:
    """``weights``: inverse document frequencies; per centroid its ``language`` and the least cosine accepted."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and how many hold each n-gram column, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COLUMNS + 1, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                totals[:-1] += (_counts(data, offsets) > 0).sum(axis=0)
                totals[-1] += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["cell", "n"])

    table = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(COLUMNS + 1)
    totals[table["cell"].to_numpy()] = table["n"].to_numpy()
    return int(totals[-1]), totals[:-1]


def cluster(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``rows`` by spherical k-means, started from rows far apart."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(count, len(rows)):
        nearest = (rows @ np.stack(centres).T).max(axis=1)
        centres.append(rows[int(nearest.argmin())])
    centres = np.stack(centres)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def fit_centroids(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Centroids | None:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that name a language; None if none does.

    Document frequencies cover all these rows. Centroids are fitted on at most ``sample`` texts
    per language, chosen by the hash of their ids; languages are few, so this fits the driver.
    """
    from pyspark.sql import Window

    known = docs.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    total, holding = document_frequencies(known)
    if not total:
        return None
    weights = np.log((1 + total) / (1 + holding)) + 0.1
    # Ids are drawn by hash, about `sample` of each language, before any are ranked.
    ids = known.select("doc_id", "lang")
    share = F.lit(float(sample)) / F.col("count")
    drawn = ids.join(ids.groupBy("lang").count(), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < 1.5 * share * (1 << 20))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    few = drawn.withColumn("rank", rank).filter(F.col("rank") <= sample).select("doc_id")
    chosen = known.join(F.broadcast(few.distinct()), "doc_id")  # at most `sample` ids per language

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                values = [row.astype(np.float16).tobytes() for row in _vectors(_counts(data, offsets), weights)]
                yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(values, pa.binary())], ["lang", "row"])

    table = chosen.select("lang", "text").mapInArrow(describe, "lang string, row binary").toArrow()
    names = np.array(table["lang"].to_pylist())
    rows = np.frombuffer(b"".join(table["row"].to_pylist()), dtype=np.float16).reshape(len(names), COLUMNS)
    centres, languages, least = [], [], []
    for name in sorted(set(names.tolist())):
        own = rows[names == name].astype(np.float32)
        found = cluster(own, centroids)
        centres.append(found)
        languages += [name] * len(found)
        least += [float(np.quantile((own @ found.T).max(axis=1), REJECTED_SHARE))] * len(found)
    return Centroids(weights, np.vstack(centres), languages, np.array(least))


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row's whole text.

    * ``score`` is the cosine to the nearest centroid, 0 to 1.
    * ``rejected``: farther from that centroid than nearly all texts of its language.
    * A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    * Only ``doc_id`` and ``text`` are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                spoken = np.array([_has_letter(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], dtype=bool)
                names, scores, rejected = ["und"] * len(spoken), np.zeros(len(spoken)), ~spoken
                if model is not None:
                    cosines = _vectors(_counts(data, offsets), model.weights) @ model.centres.T.astype(np.float32)
                    best = cosines.argmax(axis=1)
                    scores = np.where(spoken, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                    names = [model.languages[b] if s else "und" for b, s in zip(best, spoken, strict=True)]
                    rejected = ~spoken | (scores < model.least[best])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def _has_letter(text: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script; most texts show one among their ASCII bytes."""
    lowered = LOWER[text]
    if ((lowered >= 97) & (lowered <= 122)).any():
        return True
    return bool((text >= 128).any()) and any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace"))

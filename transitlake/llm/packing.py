"""Batches of similar length: near-optimal length buckets and a token budget per batch.

Every sequence of a bucket is padded to the bucket's longest. The bucket boundaries that pad
least are found by dynamic programming over the corpus-wide length histogram, whose bins hold several lengths from 128 on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.groups import number_rows

# Lengths up to 2^6 have histogram bins of their own; beyond, every power of two is cut into
# 2^6 bins. 64-bit lengths thus fit into fewer than 4,000 bins, whatever the corpus.
BIN_BITS = 6


@dataclass(frozen=True)
class Bucket:
    """Sequences longer than the bucket before and at most ``longest``, ``rows`` to a full batch."""

    longest: int
    rows: int


def length_histogram(sequences: DataFrame, length: str = "n_tokens") -> np.ndarray:
    """Rows ``(longest, count, total)`` per histogram bin, by length; exact counts, totals and maxima over all rows."""
    width = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(F.col(length), F.lit(1)))) - BIN_BITS).cast("int")
    bins = (
        sequences.select(F.col(length).cast("long").alias("length"), width.alias("width"))
        .withColumn("bin", F.expr("shiftright(length, width)"))
        .groupBy("width", "bin")
        .agg(F.max("length").alias("longest"), F.count("*").alias("count"), F.sum("length").alias("total"))
    )
    table = bins.toArrow()
    rows = np.stack([table[c].to_numpy() for c in ("longest", "count", "total")], axis=1).astype(np.int64)
    return rows[np.argsort(rows[:, 0])]


def best_boundaries(histogram: np.ndarray, buckets: int) -> list[int]:
    """The longest length of each of at most ``buckets`` buckets, such that padding is least.

    ``cost[k][j]``: least padding of the bins up to ``j`` in ``k`` buckets. Boundaries lie at bins' longest lengths.
    """
    if not len(histogram):
        return []
    longest = histogram[:, 0].astype(np.float64)
    counts = np.concatenate([[0], np.cumsum(histogram[:, 1])]).astype(np.float64)
    totals = np.concatenate([[0], np.cumsum(histogram[:, 2])]).astype(np.float64)
    bins = len(longest)
    cost, choices = np.full(bins + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, bins)):
        after, choice = cost.copy(), np.full(bins + 1, -1)
        for end in range(1, bins + 1):
            padded = cost[:end] + longest[end - 1] * (counts[end] - counts[:end]) - (totals[end] - totals[:end])
            start = int(np.argmin(padded))
            if padded[start] < after[end]:
                after[end], choice[end] = padded[start], start
        cost = after
        choices.append(choice)
    ends, end = [], bins
    for choice in reversed(choices):
        if choice[end] >= 0:
            ends.append(end)
            end = int(choice[end])
    return [int(longest[e - 1]) for e in reversed(ends)]


def plan_buckets(sequences: DataFrame, length: str, token_budget: int, buckets: int) -> list[Bucket]:
    """Optimal buckets for all sequences, with the rows that fill a batch of ``token_budget`` padded tokens."""
    ends = best_boundaries(length_histogram(sequences, length), buckets)
    return [Bucket(end, max(1, token_budget // max(end, 1))) for end in ends]


def pack(
    sequences: DataFrame, length: str = "n_tokens", token_budget: int = 65_536, buckets: int = 16, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Deal sequences into batches of similar length within a token budget.

    Returns ``doc_id``, the length as ``n_tokens``, ``bucket``, ``padded_to``, ``batch`` (from 0 in
    its bucket) and ``place`` (from 0 in its batch), and the columns named in ``carry``, one row per input row. All batches of a bucket are
    full but the last. Rows of a bucket are dealt in the order of their hashed ids, which shuffles them.

    * A null length counts as 0; a bucket of empty sequences is padded to 0 and has ``token_budget`` rows to a batch.
    * A sequence longer than the budget makes a batch of its own; it isn't cut.
    * Repeated rows and null ids take places like any other row. No rows: no buckets and no batches.
    * Only ``doc_id``, the length column and ``carry`` are read.
    """
    rows = sequences.select("doc_id", F.coalesce(F.col(length).cast("long"), F.lit(0)).alias("n_tokens"), *carry)
    planned = plan_buckets(rows.select("n_tokens"), "n_tokens", token_budget, buckets) or [Bucket(0, token_budget)]
    bucket, padded, full = F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None).cast("long")
    for number, one in reversed(list(enumerate(planned))):
        fits = F.col("n_tokens") <= one.longest
        bucket = F.when(fits, F.lit(number)).otherwise(bucket)
        padded = F.when(fits, F.lit(one.longest).cast("long")).otherwise(padded)
        full = F.when(fits, F.lit(one.rows).cast("long")).otherwise(full)
    dealt = rows.select("*", bucket.alias("bucket"), padded.alias("padded_to"), full.alias("_full"), F.xxhash64("doc_id").alias("_order"))
    numbered = number_rows(dealt, "bucket", ["_order", "doc_id"], "_number")
    return numbered.select(
        "doc_id",
        "n_tokens",
        "bucket",
        "padded_to",
        F.expr("_number div _full").alias("batch"),
        F.expr("cast(_number % _full as int)").alias("place"),
        *carry,
    )

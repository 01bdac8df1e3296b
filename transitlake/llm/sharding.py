"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

The shard follows from the key and the number of shards alone; there is no ring or
table to keep. With one more shard, a row either stays or moves into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.groups import number_rows

# The generator's multiplier, as published with the algorithm.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards - 1``."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = np.floor((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; all null keys share one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row into a shard by its ``doc_id`` and number the rows of each shard from 0.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` and ``grown_shard`` (the shard once there is one more), one row per input row.

    * Null text: no bytes, so size 1 and checksum 0.
    * Rows that share a ``doc_id``, or have none, share a shard and take different slots.
    * Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_rows(sized, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 16, files: int = 1) -> None:
    """Write the rows as Parquet, one folder ``shard=N`` per shard of about ``files`` files each; needs a new folder."""
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files))
    placed.repartition(shards * files, "shard", spread).write.partitionBy("shard").parquet(folder)

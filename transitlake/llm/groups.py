"""Work on keyed groups inside Arrow tasks, and cut large groups into bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes Spark compute the earlier steps again.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Bits of the filter that `maybe_among` sends to every task: eight megabytes.
FILTER_BITS = 1 << 26


def bit_table(chosen: DataFrame, bit: Column) -> np.ndarray:
    """An array of ``FILTER_BITS`` bits, 64 to a number, in which the places ``bit`` of all chosen rows are set."""
    words = chosen.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    table = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy()
    return bits


def maybe_among(chosen: DataFrame, *keys: str) -> Column:
    """A condition on ``keys`` that holds for every row found in ``chosen`` and for few others.

    Only the rows that pass need to be shuffled for a join with ``chosen``. The condition looks into a bit
    array of fixed size; with very many chosen keys it lets more of the others through, and stays right.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bits = bit_table(chosen, bit)

    @F.pandas_udf("boolean")
    def chosen_bit(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((bits[at >> 6] >> (at & 63)) & 1 == 1)

    return chosen_bit(bit)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The consecutive rows with equal ``keys`` (non-null integers), one table per group.

    Expects a partition sorted by ``keys``; holds one group at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[start] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def in_block_pairs(members: DataFrame, group: list[str], member: str, weight: str, limit: int, settled: str | None = None) -> DataFrame:
    """Deal the members of each group into blocks and repeat them for every pair of blocks.

    Adds ``_i``, ``_j`` (the pair of blocks, ``_i <= _j``) and ``_block`` (the
    member's own). Any two members of a group meet in the pair of their blocks. Blocks hold about
    ``limit`` of ``weight``, so a task that compares one pair of blocks has bounded
    memory, and a group of any size spreads over many tasks. A group below the limit is one block.

    Members for which the boolean column ``settled`` holds need not meet each other. Their blocks are repeated only
    for those of the others, so however many they are, each costs one row per block of others. Groups without others are left out.
    """
    done = F.col(settled) if settled else F.lit(False)

    def blocks(chosen: Column) -> Column:
        return F.coalesce(F.ceil(F.sum(F.when(chosen, F.col(weight))) / F.lit(float(limit))), F.lit(0)).cast("int")

    sizes = members.groupBy(*group).agg(blocks(~done).alias("_open"), blocks(done).alias("_rest")).filter("_open > 0")
    own = F.when(done, F.col("_open") + F.pmod(F.xxhash64(member), F.col("_rest"))).otherwise(F.pmod(F.xxhash64(member), F.col("_open")))
    met = F.when(done, F.col("_open")).otherwise(F.col("_open") + F.col("_rest"))
    return (
        members.join(sizes, group)
        .withColumn("_block", own.cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("_i", F.least("_block", "_other"))
        .withColumn("_j", F.greatest("_block", "_other"))
        .drop("_other", "_open", "_rest")
    )


def least_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest index reachable by links."""
    count = len(linked)
    labels = np.arange(count)
    while True:
        best = np.minimum(labels, np.where(linked, labels[None, :], count).min(axis=1, initial=count))
        best = best[best]
        if (best == labels).all():
            return labels
        labels = best


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of every pair ``(a[i], b[i])``; a label is the smallest index of its group."""
    while True:
        one, other = labels[a], labels[b]
        if (one == other).all():
            return labels
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column called ``name``.

    Rows are numbered inside hashed slices of a group, and slices are then shifted by
    the sizes of those before them, so no task sorts a whole group. The numbers depend
    only on ``order``; rows equal in it take their numbers in any order. Groups must be few: the table
    of shifts, one row per group and shuffle partition, is broadcast, so that the rows move once.
    """
    from pyspark.sql import Window

    slice_count = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slice_count)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(group, "_slice")
        .count()
        .select(
            F.col(group).alias("_group"),
            F.col("_slice").alias("_at"),
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
        )
    )
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_row", F.row_number().over(within) - 1)
    return (
        numbered.join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(name, F.col("_row") + F.col("_offset"))
        .drop("_slice", "_group", "_at", "_offset", "_row")
    )

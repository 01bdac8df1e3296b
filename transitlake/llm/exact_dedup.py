"""Exact duplicates by lookups in minimal perfect hash tables of known digests.

The distinct digests of a corpus's history are dealt into buckets of bounded size. Each
bucket is a minimal perfect hash table: as many slots as digests, holding the full
digest, the row that wins among its copies, and how many there are. A lookup computes
one slot and compares all 32 bytes, so a stranger that hashes to a slot is told apart.

New rows are looked up. Those whose digest is known report to its slot, which may change the winner;
the others are grouped among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.groups import runs, stored
from transitlake.llm.texts import mix

# Digests per table and rows per lookup task.
BUCKET_DIGESTS = 100_000
TASK_ROWS = 50_000

# Per slot: the digest, and the winner's id, whether it has one, the hash of its text, and the size of the group.
_PER_SLOT = {"digests": None, "keep_ids": np.int64, "has_ids": np.bool_, "keep_keys": np.int64, "sizes": np.int64}
TABLE = "bucket int, buckets int, levels array<int>, bits binary, digests binary, keep_ids binary, has_ids binary, keep_keys binary, sizes binary"
WINNER = ["keep_id", "keep_key", "group_size"]
_FOUND = "doc_id long, text_key long, digest binary, bucket int, slot long, keep_id long, keep_key long, group_size long"


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text as it is) and the SHA-256 ``digest`` of the text with A-Z lower-cased.

    A null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            hashed = [hashlib.sha256(t.as_py().lower()).digest() for t in texts]  # bytes: A-Z only
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, batch.column("text_key"), pa.array(hashed, pa.binary())], ["doc_id", "text_key", "digest"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(digest, "doc_id long, text_key long, digest binary")


def _level_positions(heads: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(heads + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit values: ``(level sizes, bits, slot of each)``.

    Every level is a bit array of twice the values left. A value alone at its position
    sets the bit and is placed; the others go on to the next level. The slot is the number of bits set before.
    """
    left, sizes, bits, places, base = np.arange(len(heads)), [], [], np.zeros(len(heads), np.int64), 0
    while len(left):
        size = 2 * len(left) + 1
        at = _level_positions(heads[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        places[left[placed]] = base + at[placed]
        sizes.append(size)
        bits.append(alone)
        base += size
        left = left[~placed]
    every = np.concatenate(bits) if bits else np.zeros(0, bool)
    return np.array(sizes, np.int32), every, (np.cumsum(every) - 1)[places] if len(heads) else places


def slots(heads: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each value; -1 where every level turns it away."""
    ranks, found, base = np.cumsum(bits) - 1, np.full(len(heads), -1, np.int64), 0
    left = np.arange(len(heads))
    for level, size in enumerate(sizes.tolist()):
        at = base + _level_positions(heads[left], level, size)
        hit = bits[at]
        found[left[hit]] = ranks[at[hit]]
        left, base = left[~hit], base + size
    return found


def _as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _heads(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix[:, 8:16]).view(np.uint64).ravel()


def _slot_columns(winners: pa.Table) -> dict[str, np.ndarray]:
    """The winners' columns as they lie in a table; a missing id has a place of its own, as every number may be an id."""
    return {
        "keep_ids": pc.fill_null(winners["keep_id"], 0).to_numpy(),
        "has_ids": pc.is_valid(winners["keep_id"]).to_numpy(),
        "keep_keys": winners["keep_key"].to_numpy(),
        "sizes": winners["group_size"].to_numpy(),
    }


def _table_batch(bucket: int, buckets: int, levels: list[int], bits: bytes, slot_columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    values = {"bucket": pa.array([bucket], pa.int32()), "buckets": pa.array([buckets], pa.int32())}
    values |= {"levels": pa.array([levels], pa.list_(pa.int32())), "bits": pa.array([bits], pa.binary())}
    return pa.RecordBatch.from_pydict(values | {name: pa.array([slot_columns[name].tobytes()], pa.binary()) for name in _PER_SLOT})


def _read_slots(row: dict) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(row[name], kind or np.uint8).reshape((-1,) if kind else (-1, 32)) for name, kind in _PER_SLOT.items()}


def build_tables(winners: DataFrame) -> DataFrame:
    """Perfect hash tables over ``winners`` (see ``winners_of``), one row per bucket."""

    buckets = winners.count() // BUCKET_DIGESTS + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["bucket"]):
            matrix = _as_matrix(group["digest"])
            heads = _heads(matrix)
            if len(np.unique(heads)) < len(heads):
                raise ValueError("two digests agree in 64 bits; build with smaller buckets")
            levels, bits, place = perfect_hash(heads)
            order = np.argsort(place)
            columns = {name: values[order] for name, values in (_slot_columns(group) | {"digests": matrix}).items()}
            yield _table_batch(group["bucket"][0].as_py(), buckets, levels.tolist(), np.packbits(bits).tobytes(), columns)

    dealt = winners.withColumn("bucket", bucket_of("digest", buckets)).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.select("bucket", "digest", *WINNER).mapInArrow(build, TABLE)


def report(tables: DataFrame, found: DataFrame) -> DataFrame:
    """The tables after every row of ``found`` (looked up, with ``slot``) has joined the group of its slot."""
    new = found.groupBy("bucket", "slot").agg(*_winner())
    both = tables.select("*", F.lit(0).alias("kind")).unionByName(new.select("*", F.lit(1).alias("kind")), allowMissingColumns=True)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["bucket"]):
            row = group.slice(0, 1).to_pylist()[0]
            slots_now, new = {name: values.copy() for name, values in _read_slots(row).items()}, group.slice(1)
            at, theirs = new["slot"].to_numpy(), _slot_columns(new)
            ours = {name: slots_now[name][at] for name in theirs}
            # As in `_winner`: the largest id, none before any; then the largest hash of a text.
            wins = np.where(
                ours["has_ids"] & theirs["has_ids"] & (ours["keep_ids"] != theirs["keep_ids"]),
                theirs["keep_ids"] > ours["keep_ids"],
                np.where(ours["has_ids"] != theirs["has_ids"], theirs["has_ids"], theirs["keep_keys"] > ours["keep_keys"]),
            )
            for name in ("keep_ids", "has_ids", "keep_keys"):
                slots_now[name][at[wins]] = theirs[name][wins]
            slots_now["sizes"][at] += theirs["sizes"]
            yield _table_batch(row["bucket"], row["buckets"], row["levels"], row["bits"], slots_now)

    return both.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(update, TABLE)


def bucket_of(digest: str, buckets: int):
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def look_up(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Add ``slot``, ``keep_id``, ``keep_key`` and ``group_size`` to ``rows`` (``doc_id``, ``text_key``, ``digest``); null where no table knows the digest.

    A bucket with many rows, as one with a very popular text, is looked up by several tasks that each get the table.
    """
    buckets = tables.agg(F.max("buckets")).first()[0] or 1
    rows = rows.select("doc_id", "text_key", "digest", bucket_of("digest", buckets).alias("bucket"))
    # Strangers count as well: a few known digests may face very many rows.
    spread = rows.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(TASK_ROWS)).cast("int").alias("_tasks"))
    rows = rows.join(spread, "bucket").withColumn("task", F.pmod(F.xxhash64("doc_id", "text_key"), F.col("_tasks")).cast("int"))
    copied = tables.join(spread, "bucket").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1)))
    both = copied.drop("_tasks").withColumn("kind", F.lit(0)).unionByName(rows.drop("_tasks").withColumn("kind", F.lit(1)), allowMissingColumns=True)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, levels, bits, table = None, None, None, None
        for batch in batches:
            for group in runs([batch], ["bucket", "task", "kind"]):
                here = (group["bucket"][0].as_py(), group["task"][0].as_py())
                if group["kind"][0].as_py() == 0:
                    row = group.slice(0, 1).to_pylist()[0]
                    levels = np.array(row["levels"], np.int64)
                    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(levels.sum())).astype(bool)
                    key, table = here, _read_slots(row)
                    continue
                slot = np.full(len(group), -1)
                if here == key:
                    matrix = _as_matrix(group["digest"])
                    slot = slots(_heads(matrix), levels, bits)
                    slot[(table["digests"][slot] != matrix).any(axis=1)] = -1
                unknown = slot < 0
                winner = [np.zeros(len(group), np.int64)] * 3 if here != key else [table[c][slot] for c in ("keep_ids", "keep_keys", "sizes")]
                no_id = unknown if here != key else unknown | ~table["has_ids"][slot]
                columns = [*(group[c].combine_chunks() for c in ("doc_id", "text_key", "digest", "bucket")), pa.array(slot, mask=unknown)]
                columns += [pa.array(values, mask=mask) for values, mask in zip(winner, (no_id, unknown, unknown), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "digest", "bucket", "slot", *WINNER])

    return both.repartition("bucket", "task").sortWithinPartitions("bucket", "task", "kind").mapInArrow(probe, _FOUND)


def _winner() -> list[Column]:
    """The winner of a group and the group's size; a partial aggregate, however large the group is."""
    best = F.max(F.struct("doc_id", "text_key"))  # a missing id is less than any
    return [best["doc_id"].alias("keep_id"), best["text_key"].alias("keep_key"), F.count("*").alias("group_size")]


def winners_of(rows: DataFrame) -> DataFrame:
    """Per digest: the largest ``doc_id``, the hash of its text, and the number of rows."""
    return rows.groupBy("digest").agg(*_winner())


def exact_duplicates(docs: DataFrame, in_history: Column | None = None) -> DataFrame:
    """Which row stays of every group of equal texts (equal once A-Z are lower-cased).

    Returns ``doc_id``, ``text_key``, ``digest``, ``keep_id`` (largest ``doc_id`` of the group), ``group_size`` and
    ``kept``, one row per input row. ``in_history`` tells from ``doc_id``, ``text_key`` and ``digest`` which rows the tables are
    built over, half of them by default; the result is the same with any.

    * Null text equals empty text.
    * Null ``doc_id``: never wins against a row with an id. In a group of such rows only, ``keep_id`` is null and the text
      with the largest hash is kept.
    * A ``doc_id`` on several rows with equal text, or rows without one that have the very same text: all these rows count and share one decision.
    """
    if in_history is None:
        in_history = F.xxhash64("text_key", "doc_id") % 2 == 0
    rows = stored(digests(docs).withColumn("old", in_history), "digests")
    old = rows.filter("old").drop("old")
    tables = stored(build_tables(winners_of(old)), "digest-tables")
    looked_up = stored(look_up(rows.filter("not old").drop("old"), tables), "lookups")
    members = looked_up.filter("slot is not null")
    tables = stored(report(tables, members), "digest-tables")
    members = look_up(old.unionByName(members.select(*old.columns)), tables)
    others = looked_up.filter("slot is null").select(*old.columns)
    others = others.join(winners_of(others), "digest")
    columns = [*old.columns, *WINNER]
    found = members.select(*columns).unionByName(others.select(*columns))
    kept = F.when(F.col("keep_id").isNull(), F.col("text_key") == F.col("keep_key")).otherwise(F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)))
    return found.withColumn("kept", kept).drop("keep_key")

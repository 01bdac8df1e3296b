"""Near-duplicate vectors of one label, found exactly through low-dimensional subspaces.

Unit vectors of cosine at least c lie within squared distance 2 - 2c. Cut the (rotated)
coordinates into subspaces and that budget in proportion to the subspaces' variance: in at
least one subspace the two vectors lie within its share. So each subspace is range-joined
under its own small budget, along its widest coordinate, and the union of
what these joins find is checked with full vectors in double precision.

The rotation makes every subspace start with a direction of large variance. It only decides how
selective the range joins are, never what they find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import components
from transitlake.llm.groups import in_block_pairs, runs, stored, unite

# Vectors of a block. Two blocks are compared in strips of rows, and what passes in pieces.
BLOCK_VECTORS = 4000
STRIP, PIECE = 256, 50_000
# Slack of a subspace's budget, and of its first test in single precision. The last check has none.
SLACK, COARSE = 1e-9, 1e-4


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can have links: ``vec_id``, ``label`` and the vector's own bytes."""
    exact = np.float32 if "float" in vectors.schema["embedding"].simpleString() else np.float64

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, values = [], []
            for row, vector in enumerate(batch.column("embedding").to_pylist()):
                if vector and None not in vector:
                    vector = np.array(vector, dtype=exact)
                    if np.isfinite(vector).all() and vector.any():
                        keep.append(row)
                        values.append(vector.tobytes())
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id").cast(pa.int64()), kept.column("label").cast(pa.string()), pa.array(values, pa.binary())],
                ["vec_id", "label", "vector"],
            )

    rows = vectors.select("vec_id", "label", "embedding").filter("vec_id is not null and label is not null")
    return rows.mapInArrow(pick, "vec_id long, label string, vector binary")


def _units(column: pa.Array | pa.ChunkedArray, exact: str) -> np.ndarray:
    """Unit vectors in double precision; scaled first, so that squares neither overflow nor vanish."""
    found = column.to_pylist()
    matrix = np.frombuffer(b"".join(found), dtype=exact).reshape(len(found), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _second_moments(vectors: DataFrame, size: int, exact: str) -> tuple[int, np.ndarray]:
    """Number of vectors of ``size`` coordinates and the sum of their outer products."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column("vector"), exact)
                count += len(units)
                total += units.T @ units
        cells = np.append(total.ravel(), count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toArrow()  # size * size + 1 rows, whatever the corpus
    values = np.zeros(size * size + 1)
    values[table["cell"].to_numpy()] = table["value"].to_numpy()
    return int(values[-1]), values[:-1].reshape(size, size)


def rotation(count: int, moments: np.ndarray, subspaces: int) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Principal axes dealt to the subspaces in turn, the subspaces' columns, and their shares of the budget."""
    variance, axes = np.linalg.eigh(moments / max(count, 1))
    order = np.argsort(-variance, kind="stable")
    dealt = [order[start::subspaces] for start in range(subspaces)]
    ends = np.cumsum([0, *map(len, dealt)])
    shares = np.array([max(variance[own].sum(), 0) for own in dealt]) + 1e-3 / subspaces
    return axes[:, np.concatenate(dealt)], [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)], shares / shares.sum()


def _links(vectors: DataFrame, size: int, exact: str, cosine: float, subspaces: int) -> DataFrame:
    """Per vector and task: how many links it has there (``links``) and one vector reached by them (``root``)."""
    count, moments = _second_moments(vectors, size, exact)
    turn, columns, shares = rotation(count, moments, min(subspaces, size))
    budgets = (2 - 2 * cosine) * shares + SLACK
    widths = np.sqrt(budgets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            turned = _units(batch.column("vector"), exact) @ turn
            for space, own in enumerate(columns):
                cell = np.floor(turned[:, own.start] / widths[space]).astype(np.int64)
                for guest in (0, 1):  # at home, and as a guest of the cell before
                    places = [np.full(len(cell), space), cell - guest, np.full(len(cell), guest)]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, *map(pa.array, places)], ["vec_id", "label", "vector", "space", "cell", "guest"]
                    )

    def near_pairs(units: np.ndarray, turned: np.ndarray, space: int, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of linked rows whose first subspace within budget is this one; ``home`` rows against all."""
        points = turned[:, columns[space]].astype(np.float32)
        squares = (points * points).sum(axis=1)
        for start in range(0, len(home), STRIP):
            strip = home[start : start + STRIP]
            distance = squares[strip, None] + squares[None, :] - 2 * (points[strip] @ points.T)
            first, second = np.nonzero(distance <= budgets[space] + COARSE)
            first = strip[first]
            for piece in range(0, len(first), PIECE):
                a, b = first[piece : piece + PIECE], second[piece : piece + PIECE]
                linked = (units[a] * units[b]).sum(axis=1) >= cosine
                a, b = a[linked], b[linked]
                gaps = (turned[a] - turned[b]) ** 2
                within = np.stack([gaps[:, own].sum(axis=1) for own in columns], axis=1) <= budgets
                counted = within.argmax(axis=1) == space
                yield a[counted], b[counted]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["part", "space", "cell", "_i", "_j"]):
            space, first, second = (group[k][0].as_py() for k in ("space", "_i", "_j"))
            ids, guest, block = (group[k].to_numpy() for k in ("vec_id", "guest", "_block"))
            units = _units(group["vector"], exact)
            links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for a, b in near_pairs(units, units @ turn, space, np.flatnonzero(guest == 0)):
                # Two rows at home meet twice, a guest only once; blocks of one kind meet elsewhere.
                new = (ids[a] != ids[b]) & ((guest[b] == 1) | (a < b)) & ((first == second) | (block[a] != block[b]))
                a, b = a[new], b[new]
                links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                labels = unite(labels, a, b)
            own = np.flatnonzero(links)
            if len(own):
                columns_out = [pa.array(ids[own]), pa.array(links[own]), pa.array(ids[labels[own]])]
                yield pa.RecordBatch.from_arrays(columns_out, ["vec_id", "links", "root"])

    dealt = vectors.mapInArrow(deal, "vec_id long, label string, vector binary, space long, cell long, guest long")
    dealt = dealt.withColumn("part", F.xxhash64("label")).withColumn("one", F.lit(1))
    keys = ["part", "space", "cell"]
    blocks = in_block_pairs(dealt, keys, "vec_id", "one", BLOCK_VECTORS).drop("label", "one")
    keys += ["_i", "_j"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "vec_id long, links long, root long")


def near_vectors(vectors: DataFrame, cosine: float = 0.93, subspaces: int = 8) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group what is linked.

    Returns, one row per input row, ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (the vector is its group's smallest).

    * Null label: linked with nothing. So are vectors that are null, empty or zero, or hold a null or non-finite value.
    * Vectors of different lengths are never linked.
    * A null ``vec_id`` links nothing; its row has a null component and is kept.
    * ``vec_id`` must be unique otherwise; repeated rows of one ``vec_id`` count as links of the others.
    * Only ``vec_id``, ``label`` and ``embedding`` are read.
    """
    exact = "f4" if "float" in vectors.schema["embedding"].simpleString() else "f8"
    usable = stored(usable_vectors(vectors), "vectors")
    sizes = [row[0] for row in usable.select(F.length("vector")).distinct().collect()]  # usually one
    found = usable.limit(0).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
    for size in sizes:
        part = _links(usable.filter(F.length("vector") == size), size // int(exact[1]), exact, cosine, subspaces)
        found = found.unionByName(stored(part, "vector-links"))
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    counts = found.groupBy(F.col("vec_id").alias("counted")).agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        ids.join(counts, F.col("vec_id") == F.col("counted"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )

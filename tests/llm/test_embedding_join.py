from __future__ import annotations

import numpy as np

from transitlake.llm import embedding_join as join

SCHEMA = "vec_id long, embedding array<float>, label int, links int, unit string"


def expected(rows, cosine):
    """Compare every vector with every other of its label."""
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            values = np.float32(vector).astype(float)
            usable[vec_id] = (label, values / np.linalg.norm(values))
    links = {i: set() for i in usable}
    for a, (label, x) in usable.items():
        for b, (other, y) in usable.items():
            if a != b and label == other and len(x) == len(y) and x @ y >= cosine:
                links[a].add(b)
    out = []
    for vec_id, _, _ in rows:
        reached, todo = {vec_id}, [vec_id]
        while todo:
            for b in links.get(todo.pop(), ()):
                if b not in reached:
                    reached.add(b)
                    todo.append(b)
        least = min(reached) if vec_id is not None else None
        out.append((vec_id, len(links.get(vec_id, ())), least, vec_id == least))
    return sorted(out, key=str)


def actual(spark, rows, cosine=0.93, **options):
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    return sorted((tuple(r) for r in join.near_vectors(vectors, cosine, **options).collect()), key=str)


def clustered(count: int, size: int, seed: int):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, size))
    vectors = centres[draw.integers(8, size=count)] + draw.normal(size=(count, size)) * draw.choice([0.01, 0.2, 0.3, 1.0], (count, 1))
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, draw.integers(2, size=count), strict=True))]


def test_matches_all_pairs(spark):
    rows = clustered(300, 16, 1)
    assert actual(spark, rows) == expected(rows, 0.93)
    assert actual(spark, rows, subspaces=3) == expected(rows, 0.93)


def test_blocks_count_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_VECTORS", 20)
    rows = clustered(250, 8, 2)
    assert actual(spark, rows, 0.8) == expected(rows, 0.8)


def test_odd_vectors(spark):
    one = [1.0, 0.0, 0.0]
    rows = [
        (1, one, 1), (2, [2.0, 0.0, 0.0], 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0] * 3, 1),
        (8, [1.0, None, 0.0], 1), (9, [float("nan"), 1.0, 0.0], 1), (10, [float("inf"), 1.0, 0.0], 1), (None, one, 1), (11, [1e-30, 0.0, 0.0], 1),
        (12, [1.0, 0.0], 1), (13, [1.0, 0.0], 1), (14, [3e38, 3e37, 0.0], 1),
    ]
    assert actual(spark, rows) == expected(rows, 0.93)
    assert actual(spark, []) == []


def test_table_matches_all_pairs(spark, tables_dir):
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert sorted((tuple(r) for r in join.near_vectors(vectors).collect()), key=str) == expected(rows, 0.93)

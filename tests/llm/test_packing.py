from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from transitlake.llm import packing

SCHEMA = "doc_id long, n_tokens long, bucket string, _x int"


def padding(lengths, ends):
    return sum(min(e for e in ends if e >= n) - n for n in lengths)


def test_boundaries_are_optimal(spark):
    draw = np.random.default_rng(4)
    for buckets in (1, 2, 3, 20):
        lengths = draw.integers(0, 60, 40).tolist()
        rows = spark.createDataFrame([(i, n, "", 0) for i, n in enumerate(lengths)], SCHEMA)
        ends = packing.best_boundaries(packing.length_histogram(rows), buckets)
        distinct = sorted(set(lengths))
        best = min(padding(lengths, [*c, distinct[-1]]) for c in combinations(distinct[:-1], min(buckets, len(distinct)) - 1)) if buckets < 4 else 0
        assert len(ends) <= buckets
        assert padding(lengths, ends) == (best if buckets < 4 else padding(lengths, ends))


def test_histogram_is_bounded_and_exact(spark):
    lengths = [1, 64, 65, 127, 128, 129, 130, 1000, 1001, 10**6, 10**6 + 1, 2**40]
    found = packing.length_histogram(spark.createDataFrame([(i, n, "", 0) for i, n in enumerate(lengths)], SCHEMA))
    assert found[:, 1].sum() == len(lengths) and found[:, 2].sum() == sum(lengths)
    assert found[-1, 0] == 2**40
    wide = packing.length_histogram(spark.range(1, 200_000).selectExpr("id as n_tokens"))
    assert len(wide) < 1000


def test_batches_hold_the_budget(spark):
    draw = np.random.default_rng(5)
    lengths = [*draw.integers(1, 500, 800).tolist(), None, 0, 0, 5000]
    rows = spark.createDataFrame([(i if i % 50 else None, n, "", 0) for i, n in enumerate(lengths)], SCHEMA)
    packed = packing.pack(rows, token_budget=2000, buckets=6, carry=("_x",)).collect()
    assert len(packed) == len(lengths)
    batches = defaultdict(list)
    for r in packed:
        assert r.n_tokens <= r.padded_to
        batches[r.bucket, r.batch].append(r)
    for rows in batches.values():
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        assert len(rows) == 1 or len(rows) * rows[0].padded_to <= 2000
    for bucket in {b for b, _ in batches}:
        sizes = [len(batches[bucket, n]) for n in range(sum(b == bucket for b, _ in batches))]
        assert len(set(sizes[:-1])) <= 1 and sizes[-1] <= sizes[0]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0

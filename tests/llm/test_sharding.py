from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import sharding


def plain_jump(key: int, shards: int) -> int:
    """One key at a time, in whole numbers."""
    shard, target = -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


def test_matches_one_key_at_a_time():
    keys = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    for shards in (1, 2, 16, 17, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [plain_jump(int(k), shards) for k in keys]


def test_growing_moves_rows_only_into_the_new_shard(spark, tables_dir):
    rows = sharding.assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 16).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    moved = sum(r.grown_shard == 16 for r in rows)
    assert 0.5 < moved / (len(rows) / 17) < 1.6
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.6 * len(rows) / 16


def test_slots_are_gapless_and_odd_rows_are_kept(spark):
    rows = sharding.assign_shards(documents(spark, ODD_TEXTS), 4).collect()
    assert len(rows) == len(ODD_TEXTS)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD_TEXTS)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == texts
    assert sharding.assign_shards(documents(spark, []), 4).count() == 0


def test_written_shards_hold_every_row(spark, scratch):
    docs = documents(spark, ODD_TEXTS).drop("shard")
    sharding.write_shards(docs, f"{scratch}/shards", 4, files=2)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(ODD_TEXTS)

from __future__ import annotations

import hashlib
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import exact_dedup as dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        key = (text or "").translate(LOWER)
        ids = [i for i in groups[key] if i is not None]
        keep = max(ids) if ids else None
        out.append((doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def actual(found):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found.collect()), key=str)


def test_perfect_hash_is_minimal_and_tells_strangers():
    values = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    levels, bits, places = dedup.perfect_hash(values)
    assert sorted(places.tolist()) == list(range(5000))
    assert (dedup.slots(values, levels, bits) == places).all()
    assert dedup.perfect_hash(values[:0])[1].size == 0


def test_odd_rows_match_plain_grouping(spark):
    rows = [*ODD_TEXTS, (20, "ÄB"), (21, "äb"), (22, "Äb"), (23, "one")]
    assert actual(dedup.exact_duplicates(documents(spark, rows))) == expected(rows)


def test_table_matches_plain_grouping(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert actual(dedup.exact_duplicates(docs)) == expected(rows)


def test_popular_digest_is_looked_up_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", 10)
    monkeypatch.setattr(dedup, "BUCKET_DIGESTS", 3)
    rows = [(i, "same" if i % 3 else f"own {i // 6}") for i in range(200)]
    assert actual(dedup.exact_duplicates(documents(spark, rows))) == expected(rows)


@pytest.mark.parametrize("old", ["true", "false", "doc_id % 2 = 0 or doc_id is null", "doc_id % 2 = 1", "doc_id < 5"])
def test_any_history_gives_the_same_groups(spark, monkeypatch, old):
    monkeypatch.setattr(dedup, "BUCKET_DIGESTS", 3)
    rows = [*ODD_TEXTS, *[(i, f"Text {i % 5}") for i in range(20)], (99, "only once"), (-3, "below zero"), (-3, "BELOW zero")]
    assert actual(dedup.exact_duplicates(documents(spark, rows), F.coalesce(F.expr(old), F.lit(False)))) == expected(rows)


@pytest.mark.parametrize("old", [None, True, False])
def test_equal_texts_without_ids_keep_one(spark, old):
    rows = [(None, "twin"), (None, "twin"), (None, "TWIN"), (None, "Twin"), (1, "b"), (2, "B"), (None, "b"), (7, "alone"), (None, "single")]
    found = dedup.exact_duplicates(documents(spark, rows), None if old is None else F.lit(old)).collect()
    assert len(found) == len(rows)
    twins = [r for r in found if r.group_size == 4]
    assert len(twins) == 4 and {r.keep_id for r in twins} == {None}
    assert len({r.text_key for r in twins if r.kept}) == 1
    others = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found if r.group_size < 4)
    assert others == [(0, 0, 1, True), (0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (7, 7, 1, True)]


def test_empty_table(spark):
    assert dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_known_digests_of_an_earlier_corpus(spark):
    earlier = dedup.digests(documents(spark, [(1, "a"), (2, "b"), (3, "B")]))
    tables = dedup.build_tables(dedup.winners_of(earlier))
    new = dedup.digests(documents(spark, [(10, "B"), (11, "c")]))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in dedup.look_up(new, tables).collect()} == {10: (3, 2), 11: (None, None)}

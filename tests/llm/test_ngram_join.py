from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import ngram_join as join


def shingles(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def expected(rows, words, percent):
    """Group by comparing every text with every other."""
    sets = [shingles(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_token = {}
    for at, own in enumerate(sets):
        for token in own:
            by_token.setdefault(token, []).append(at)
    pairs = {(a, b) for at in by_token.values() for a in at for b in at if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and None not in (rows[a][0], rows[b][0]):
            root[find(a)] = find(b)
    groups = {}
    for at, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(at), []).append(doc_id)
    return sorted(((i, len(s), min(groups[find(at)]) if i is not None else None) for at, ((i, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def actual(docs, words, percent):
    return sorted((tuple(r) for r in join.similar_groups(docs, words, percent).collect()), key=str)


def near_copies(seed: int, count: int) -> list[tuple[int, str]]:
    """Copies of a few texts with some words replaced, around the threshold; made up."""
    draw = random.Random(seed)
    common = [f"w{i}" for i in range(30)]
    bases = [[draw.choice(common) if draw.random() < 0.7 else f"r{draw.random()}" for _ in range(draw.choice([8, 12, 40, 150]))] for _ in range(6)]
    rows = []
    for i in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 1, 2, 3, 6])):
            words[draw.randrange(len(words))] = draw.choice(common)
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 80), (2, 100)])
def test_near_copies_match_all_pairs(spark, words, percent):
    rows = near_copies(percent + words, 150)
    assert actual(documents(spark, rows), words, percent) == expected(rows, words, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 300)
    rows = near_copies(5, 120)
    assert actual(documents(spark, rows), 3, 90) == expected(rows, 3, 90)


def test_copies_of_one_text_meet_only_its_representatives(spark, monkeypatch):
    """Near copies of one text, made up: ten times as many cost about ten times the comparisons, not a hundred."""
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 500)
    dealt = []
    deal = join.in_block_pairs

    def counted(members, group, member, weight, limit, settled=None):
        blocks = deal(members, group, member, weight, limit, settled)
        if settled:
            dealt[-1] += blocks.count()
        return blocks

    monkeypatch.setattr(join, "in_block_pairs", counted)
    text = [f"word{i}" for i in range(100)]
    for copies in (60, 600):
        dealt.append(0)
        rows = [(i, " ".join([*text, f"end{i}"])) for i in range(copies)]
        assert {r["component_id"] for r in join.similar_groups(documents(spark, rows), 3, 90).collect()} == {0}
    assert dealt[1] < 3 * 600 and dealt[1] < 15 * dealt[0]


def test_odd_rows(spark):
    rows = [*ODD_TEXTS, (30, "ONE"), (31, "one two"), (32, "two one")]
    assert actual(documents(spark, rows), 3, 90) == expected(rows, 3, 90)
    assert join.similar_groups(documents(spark, [])).count() == 0


def test_table_matches_all_pairs(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert actual(docs, 3, 90) == expected(rows, 3, 90)


def test_similar_texts_share_a_key_whatever_is_frequent():
    draw = np.random.default_rng(3)
    frequent = np.uint64(63 << 58)
    for _ in range(300):
        size, rare = int(draw.integers(10, 200)), draw.random()
        one = np.unique(draw.integers(0, 2**57, size).astype(np.uint64) | np.where(draw.random(size) < rare, np.uint64(0), frequent))
        changed = len(one) // 19
        other = np.unique(np.concatenate([np.delete(one, draw.choice(len(one), changed, False)), draw.integers(0, 2**57, changed).astype(np.uint64) | frequent]))
        if 100 * len(np.intersect1d(one, other)) >= 90 * len(np.union1d(one, other)) and len(np.setxor1d(one, other)):
            assert len(np.intersect1d(join.index_keys(one, 90, 4), join.index_keys(other, 90, 4)))

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import phrases


def collocations_by_definition(rows: list, top: int, max_words: int, min_count: int, contained_percent: int) -> list[tuple]:
    """Count every phrase in a dictionary, then apply the definition phrase by phrase."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[start : start + size])] += 1
    found = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if n >= min_count and len(p) > 1}
        inside = Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for start in range(len(phrase) - size + 1):
                    part = phrase[start : start + size]
                    inside[part] = max(inside[part], n)
        scored = []
        for phrase, a in frequent.items():
            if 100 * inside[phrase] >= contained_percent * a:
                continue
            cuts = [(1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_texts() -> list[tuple[str | None, str]]:
    draw = np.random.default_rng(5)
    words = np.array(["New", "york", "new", "city", "é", "of", "the", "a\x1cb", "no."])
    ends = np.array([" ", " ", " ", "  ", "\t", ", ", "\n", "\r"])
    langs = ["en", "fr", None]
    return [(langs[n % 3], "".join(np.char.add(draw.choice(words, 60), draw.choice(ends, 60)))) for n in range(60)]


@pytest.mark.parametrize("held", [phrases.HELD_PHRASES, 10])
def test_matches_the_definition(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 100 * held)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top, max_words, min_count, percent in ((2000, 5, 3, 100), (7, 4, 10, 60), (50, 2, 1, 100)):
        found = phrases.collocations(docs, top, max_words, min_count, percent)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == collocations_by_definition(rows, top, max_words, min_count, percent)


@pytest.mark.parametrize(("words", "share"), [(0, 0.4), (3, 0.9)])
def test_limits_on_rare_words_lose_nothing(spark, monkeypatch, words, share):
    draw = np.random.default_rng(3)
    names = np.array([f"w{n}" for n in range(60)])
    rows = []
    for n in range(90):
        drawn = names[np.minimum(draw.zipf(1.3, 80) - 1, 59)]
        rows.append((["en", "fr", None][n % 3], " ".join(drawn) + f" w{n % 50} of w{n % 50} w{n % 50}, " * 3))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    monkeypatch.setattr(phrases, "FEW_WORDS", 0)
    monkeypatch.setattr(phrases, "RARE_WORDS", words)
    monkeypatch.setattr(phrases, "RARE_SHARE", share)
    for top, percent in ((12, 100), (5, 60)):
        found = phrases.collocations(docs, top, 5, 4, percent)
        assert sorted(map(tuple, found.collect())) == collocations_by_definition(rows, top, 5, 4, percent)


def test_tasks_hand_over_few_common_phrases(spark):
    # Every text has the same common phrases, and one of 40 rare names twice in a row.
    common = "".join(f"the {a} of the {b} and " for a in "pqrst" for b in "uvwxyz")
    rows = [("en", f"{common} n{n % 40} n{n % 40} .") for n in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(8)
    words = phrases._word_counts(docs, 10)
    tables = [None, phrases._marked(words)]
    tables += [phrases._sifted(docs, 2, 10, tables[1])]
    counted = phrases.phrase_counts(docs, tables, phrases._marked(words.filter("n <= 20")), 2, 10)
    assert {r.phrase for r in counted.collect()} == {f"and n{n}" for n in range(40)} | {f"n{n} n{n}" for n in range(40)}


def test_words_named_like_languages(spark):
    rows = [("de", "en en en, de"), ("en", "de de, en de")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, phrases.collocations(docs, 10, min_count=2).collect())) == collocations_by_definition(rows, 10, 5, 2, 100)


def test_given_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text")
    found = sorted(map(tuple, phrases.collocations(docs, 2000, min_count=20).collect()))
    assert found and found == collocations_by_definition(docs.collect(), 2000, 5, 20, 100)


def test_index_grows_phrases_to_both_sides():
    text = np.array([1, 2, 1, 2, 3, 0, 1, 2, 3, 0])

    def grown(wanted):
        return {tuple(text[p : p + size]): n for size, places, counts in phrases.repeated_phrases(text, 4, wanted) for p, n in zip(places, counts, strict=True)}

    assert grown(lambda size, places: text[places] == 2) == {(2, 1): 1, (2, 3): 2}
    assert grown(lambda size, places: places >= 0) == {(1, 2): 3, (2, 1): 1, (2, 3): 2, (1, 2, 1): 1, (2, 1, 2): 1, (1, 2, 3): 2, (1, 2, 1, 2): 1, (2, 1, 2, 3): 1}


def test_odd_rows(spark):
    found = phrases.collocations(documents(spark, ODD_TEXTS), top=10, min_count=2).collect()
    assert sorted(map(tuple, found)) == collocations_by_definition([("en", text) for _, text in ODD_TEXTS], 10, 5, 2, 100)
    assert phrases.collocations(documents(spark, []), top=10).count() == 0
    assert phrases.collocations(documents(spark, [(1, None), (2, "")]), top=10).count() == 0


def test_few_phrases_need_little_memory():
    import tracemalloc

    text = b"some words " * 400_000
    rows = pa.RecordBatch.from_arrays([pa.array(["en"])], ["lang"])
    shard = phrases.Shard(rows, np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    tracemalloc.start()
    found = shard.phrases(np.array([0, 799_999]), 1, np.array([7, 8]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [{"lang": "en", "phrase": "some", "n": 7}, {"lang": "en", "phrase": "words", "n": 8}]
    assert peak < 1 << 20

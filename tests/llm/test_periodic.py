from __future__ import annotations

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import periodic
from transitlake.llm.texts import mix


def runs_by_definition(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every period in turn: the longest stretches in which words that far apart are equal."""
    best = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_repeats * period):
                best.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in best.items())


def hashed(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return mix(np.array([w for t in texts for w in t], dtype=np.uint64) + np.uint64(7)), np.cumsum([0, *map(len, texts)])


def test_runs_match_the_definition():
    draw = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for _ in range(int(draw.integers(1, 6))):
            text = []
            for _ in range(int(draw.integers(0, 5))):
                part = draw.integers(0, draw.integers(1, 5), size=int(draw.integers(1, 9))).tolist()
                text += (part * int(draw.integers(1, 9)))[: int(draw.integers(1, 50))]
            texts.append(text)
        for min_words, min_repeats in ((24, 3), (6, 3), (5, 4)):
            found = periodic.find_runs(*hashed(texts), min_words, min_repeats).tolist()
            expected = [[n, *run] for n, text in enumerate(texts) for run in runs_by_definition(text, min_words, min_repeats)]
            assert found == expected


def test_one_copy_stays(spark):
    song = "la li lu " * 10
    texts = [(1, f"first {song}last"), (2, "Ha\n\nha\tHa " * 9), (3, "ho " * 23), (4, "ho " * 24), (5, f"{'a b ' * 12}{'c d ' * 12}")]
    rows = {r.doc_id: r for r in periodic.collapse_runs(documents(spark, texts)).collect()}
    assert rows[1].text == "first la li lu last" and [tuple(r) for r in rows[1].runs] == [(1, 30, 3)]
    assert rows[2].text == "Ha ha Ha" and [tuple(r) for r in rows[2].runs] == [(0, 27, 3)]
    assert rows[3].text == " ".join(["ho"] * 23) and not rows[3].runs
    assert rows[4].text == "ho"
    assert rows[5].text == "a b c d"


def test_odd_rows(spark):
    found = periodic.collapse_runs(documents(spark, ODD_TEXTS)).collect()
    assert len(found) == len(ODD_TEXTS)
    texts = {r.doc_id: r.text for r in found if r.doc_id is not None}
    assert texts[1] == texts[2] == texts[3] == "" and texts[7] == "word" and texts[8] == "x" * 100_000
    assert texts[9].split() == ODD_TEXTS[8][1].split() and "\t" not in texts[9]
    assert sorted(r.text for r in found if r.doc_id is None) == ["", "no id"]
    assert periodic.collapse_runs(documents(spark, [])).count() == 0

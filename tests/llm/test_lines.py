from __future__ import annotations

from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import lines


def passage(name: str, count: int, words: int = 10) -> list[str]:
    return [" ".join(f"{name}{line}x{word}" for word in range(words)) for line in range(count)]


def test_later_passages_go_and_first_ones_stay(spark):
    shared, longer = passage("s", 7), passage("long", 1, 60)
    rows = [
        (1, "\n".join([*passage("a", 3), *shared, *passage("b", 2)])),
        (2, "\n".join(["own start", *shared, "own end"])),
        (3, "\n".join([*passage("c", 1), *longer])),
        (4, "\n".join([*longer, "tail", *shared[:2]])),  # two lines are no passage
        (5, "\n".join([*passage("d", 8), "between", *passage("d", 8)])),
    ]
    found = {r.doc_id: r.text for r in lines.remove_repeats(documents(spark, rows)).collect()}
    assert found[1] == rows[0][1] and found[3] == rows[2][1]
    assert found[2] == "own start\nown end"
    assert found[4] == "\n".join(["tail", *shared[:2]])
    assert found[5] == "\n".join([*passage("d", 8), "between"])


def test_odd_rows(spark):
    rows = [*ODD_TEXTS, (60, "\n".join(passage("e", 6))), (60, "\n".join(passage("e", 6))), (None, "\n".join(passage("e", 6)))]
    found = lines.remove_repeats(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    assert lines.remove_repeats(documents(spark, [])).count() == 0


def test_passages_inside_longer_lines_go(spark):
    shared = " ".join(passage("s", 6))
    rows = [
        (1, f"first {shared} one"),
        (2, f"own start {shared} own end"),
        (3, f"top\nbefore {shared}\nafter"),
        (4, f"{shared} tail"),
        (5, "again " + "ha " * 70 + "end"),  # one stretch, no copy of itself
        (6, "more " + "ha " * 90 + "é"),
    ]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeats(documents(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("own start own end", 1), 3: ("top\nbefore\nafter", 1), 4: ("tail", 1), 5: (rows[4][1], 0), 6: ("more é", 1)}


def test_only_words_that_an_earlier_passage_has_are_removed(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = {r.doc_id: r.text.encode().split() for r in docs.collect() if r.text is not None}
    after = {r.doc_id: r.text.encode().split() for r in lines.remove_repeats(docs).collect() if r.text is not None}
    repeated = {r.doc_id: r.repeated for r in lines.repeated_words(docs)[1].collect()}
    assert any(repeated.values())
    earlier = b""
    for doc_id, words in sorted(before.items()):
        gone = set()
        for start, end in repeated.get(doc_id, []):
            gone.update(range(start, end))
            sought = b" " + b" ".join(words[start:end]) + b" "
            assert sought in earlier or sought in b" " + b" ".join(words[: end - 1]) + b" "
        assert after[doc_id] == [word for at, word in enumerate(words) if at not in gone]
        earlier += b"\n " + b" ".join(words) + b" "

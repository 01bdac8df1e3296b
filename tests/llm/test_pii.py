"""All identifiers in these texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str):
    """The definition: scan with each pattern from the left and drop matches that fail the kind's rule."""
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), order, kind, m.end()))
    return [(s, k, e) for s, _, k, e in sorted(out)]


def test_scanner_equals_the_patterns_on_random_texts():
    draw = random.Random(5)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", " ", "1", "4111 1111 1111 1111", "10.0.0.1", "255", "256.1.1.1", "+49 (30) 123-45", "+", "é", "00", "_", "(", ","]
    for _ in range(6000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        assert pii.known_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000, "a@" * 100_000, "+1 " * 60_000, "1." * 100_000):
        pii.known_spans(text)


def test_table_matches_patterns(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = pii.personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind != pii.FOUND] == plain_spans(texts[row.doc_id] or "")


def test_bootstrap_finds_identifiers_by_their_cue(spark):
    seeds = [(i, f"Please note: account holder mail{i}@example.org joined in 2019 with 12 items") for i in range(8)]
    unseen = [(20, "Please note: account holder XK-7781-92 joined"), (21, "the part XK-7781-92 again"), (22, "order 2019-44-1 of items"), (23, None)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.personal_data(documents(spark, seeds + unseen)).collect()}
    assert found[20] == [(pii.FOUND, 28, 38)]
    assert found[21] == [(pii.FOUND, 9, 19)]  # known by now, without its cue
    assert found[22] == [] and found[23] == []
    assert all(len(found[i]) == 1 and found[i][0][0] == "email" for i in range(8))


def test_words_common_in_other_texts_are_no_cue(spark):
    seeds = [(i, f"write to mail{i}@example.org") for i in range(8)]
    rows = [*seeds, (20, "back to XK-7781-92"), *[(i, "we write to friends and go to town") for i in range(30, 60)]]
    found = {r.doc_id: r.spans for r in pii.personal_data(documents(spark, rows)).collect()}
    assert found[20] == [] and len(found[0]) == 1


def test_identifiers_are_followed_over_many_cues(spark):
    texts = [f"alpha mail{i}@example.org" for i in range(20)]
    texts += [f"alpha XK-100{i}" for i in range(4)] + [f"beta XK-100{i}" for i in range(4)] * 5
    texts += [f"beta YK-200{i}" for i in range(3)] + [f"gamma YK-200{i}" for i in range(3)] * 5
    texts += ["gamma ZK-3000"]
    found = {r.doc_id: r.spans for r in pii.personal_data(documents(spark, list(enumerate(texts)))).collect()}
    assert all(len(spans) == 1 for spans in found.values())


def test_odd_rows(spark):
    assert pii.personal_data(documents(spark, ODD_TEXTS)).filter(F.size("spans") == 0).count() == len(ODD_TEXTS)
    assert pii.personal_data(documents(spark, [])).count() == 0


def test_mask_replaces_spans(spark):
    text = "é me@example.org, +1 555 010 9999 end"
    docs = documents(spark, [(1, text), (2, "clean"), (3, "x 4111111111111111")])
    found = pii.personal_data(docs).select("doc_id", "spans")
    masked = docs.join(found, "doc_id").select("doc_id", pii.mask(F.col("text"), F.col("spans")).alias("text"))
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "é <EMAIL>, <PHONE> end", 2: "clean", 3: "x <CARD>"}

from __future__ import annotations

import os
import random

from tests.llm.rows import ODD_TEXTS, documents
from transitlake.llm import tokens


def ranks() -> bytes:
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pieces_encode_as_the_whole_text():
    encoding, draw = tokens._encoding(ranks()), random.Random(2)
    parts = ["a", "B", "word", "'s", "'ll", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "1", "漢", "é", ".", "!?", "_", "😀", "́"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(60)))
        pieces = tokens.chunks(text, 5)
        assert "".join(pieces) == text
        assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text), repr(text)


def test_round_trip_and_ids(spark):
    encoding = tokens._encoding(ranks())
    rows = [*ODD_TEXTS, (40, "It's 12 o'clock.  \n<|endoftext|> fine " * 400)]
    encoded = tokens.encode(documents(spark, rows), ranks(), chunk=1000)
    found = sorted(((r.doc_id, list(r.tokens), bytes(r.decoded)) for r in tokens.decode(encoded, ranks()).collect()), key=str)
    assert found == sorted(((i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows), key=str)
    assert tokens.encode(documents(spark, []), ranks()).count() == 0

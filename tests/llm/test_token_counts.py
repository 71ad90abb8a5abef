"""Counts after edits equal those of tokenizing the edited text anew."""

from __future__ import annotations

import os
import random

from tillsight.llm.token_counts import TokenTree, apply_edits, count_tokens, piece_counter

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
PARTS = ["a", "word", "It's", "we'll", " ", "  ", "\n", "\n\n", "\t", " \t ", "12", "3", "?!", "été", "日本", "'", "s", "👍🏽", " ", "x"]


def test_random_edits():
    counter = piece_counter(open(PATH).read())
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice(PARTS) for _ in range(n))
    for _ in range(250):
        text = make(rng.choice([0, 1, 5, 40, 700]))
        tree = TokenTree.of(text, counter)
        assert tree.tokens == len(counter.encoding.encode_ordinary(text))
        for _ in range(8):
            at, removed, inserted = rng.randint(0, len(text) + 3), rng.choice([0, 0, 1, 2, 30, 900]), make(rng.choice([0, 0, 1, 2, 50]))
            want = text[:at] + inserted + text[at + removed :]
            text, _ = tree.edit(text, at, removed, inserted, counter)
            assert text == want
            assert tree.tokens == len(counter.encoding.encode_ordinary(text)), (at, removed, inserted)
            assert tree.sums[1, 0] == len(text)


def test_edits_stay_cheap_however_many_came_before():
    counter = piece_counter(open(PATH).read())
    rng = random.Random(4)
    text = " ".join(rng.choice(["plain", "words", "it's", "12", "été", "a"]) for _ in range(32_000))
    tree, most = TokenTree.of(text, counter), 0
    for i in range(2_000):
        at = rng.randint(0, len(text)) if i % 4 else rng.randint(40_000, 40_300)
        text, encoded = tree.edit(text, at, rng.choice([0, 1, 3]), rng.choice(["", "x", " ", "new ", "\n"]), counter)
        most = max(most, encoded)
    assert most <= 300
    assert tree.tokens == len(counter.encoding.encode_ordinary(text)) and tree.sums[1, 0] == len(text)


def test_tables(spark):
    long = "some plain words. " * 30_000
    rows = [(1, long, [(250_000, 3, "new")], 0), (2, None, None, 0), (2, None, [(5, 1, "x y")], 0), (None, "", [], 0), (4, "abc", [None, (1, None, None)], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>, n_tokens int")
    got = sorted(apply_edits(count_tokens(docs, PATH), PATH).collect(), key=lambda r: (r.doc_id or 0, r.text or ""))
    encoding = piece_counter(open(PATH).read()).encoding
    assert [r.text for r in got] == ["", long[:250_000] + "new" + long[250_003:], None, "x y", "abc"]
    assert [r.n_tokens for r in got] == [len(encoding.encode_ordinary(r.text or "")) for r in got]
    assert got[1].n_encoded < 200
    assert apply_edits(count_tokens(docs.limit(0), PATH), PATH).count() == 0

"""Winnowed matches against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

from tillsight.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    result = {}
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if got := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= got
        result[doc] = (len(w), len(hit), found - {None})
    return result


def test_every_window_is_found(spark):
    rng = random.Random(6)
    vocabulary = ["the", "The", "of", "été", "日本", "x1", "A", "b", "straße", "I"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([1, 2, 3, 5, 6, 9, 10, 11, 15, 40, 40, 40])]
    items = [(i, t) for i, t in items if i > 2] + [(20, "rare"), (21, "two, Words"), (22, None), (23, " ,. "), (24, items[9][1]), (24, "two words"), (None, "without an id")]
    docs = [(i, make(rng.choice([0, 1, 5, 12, 80]))) for i in range(150)]
    for i in range(150, 450):
        source = words(rng.choice(items)[1]) or ["x"]
        a = rng.randrange(len(source))
        cut = source[a : a + rng.choice([4, 9, 10, 11, 30])]
        docs.append((i, f"{make(rng.randint(0, 9))} {rng.choice([' ', ', ', '-']).join(cut)} {make(rng.randint(0, 9))}"))
    docs += [(500, None), (501, ""), (502, "?!"), (503, "so rare"), (504, "it is without an id."), (505, f"{make(60_000)} {items[8][1]}")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(frame, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in found} == plain(docs, items)
    assert len(found) == len(docs) and sum(r.n_hit > 0 for r in found) > 50
    assert all(len(r["items"]) == len(set(r["items"])) for r in found)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, text)], "item_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(docs, benchmark).collect())
    assert found == [(0, 2, 0, []), (0, 11, 11, [5]), (1, 11, 11, [5]), (1, 11, 11, [5])]
    assert [r.n_hit for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()] == [0] * 4
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0

"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tillsight.llm.components import connected_components
from tillsight.llm.simhash import fingerprint, near_duplicates, near_pairs, print_links


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints, ids, radius=4):
    low = list(range(len(prints)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                low[b] = a
    groups = {}
    for i in range(len(prints)):
        groups.setdefault(root(i), []).append(i)
    known = {r: min((ids[i] for i in g if ids[i] is not None), default=None) for r, g in groups.items()}
    return [known[root(i)] for i in range(len(prints))]


def test_documents_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["The", "a", "Été", "straße", "x", "日本", "of it", "Ünder"] + [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 60, 400]))] for _ in range(25)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three"]
    for b in base:
        for _ in range(4):
            near = list(b)
            for _ in range(rng.choice([0, 0, 1, 1, 3])):
                near[rng.randrange(len(near))] = "changed"
            texts.append(rng.choice([" ", "\n", "  "]).join(near))
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)] + [(None, texts[10], "x"), (None, "alone here", "x"), (7, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    got = {(r.doc_id, r.simhash, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    groups = plain_groups(prints, [r[0] for r in rows])
    assert got == {(r[0], p - (1 << 64) if p >> 63 else p, g) for r, p, g in zip(rows, prints, groups)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_common_and_rare_fingerprints_reach_all_their_rows(spark):
    copied, rare = "one text that many rows repeat word for word", [f"{i} " * 6 for i in range(700)]
    texts = [copied] * 500 + rare + rare[:50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(prints, range(len(texts)))


def test_very_long_text():
    text = " ".join(f"W{i % 977}" for i in range(150_000))
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


def test_bit_sliced_comparison_finds_exactly_the_near_pairs():
    rng = np.random.default_rng(1)
    for radius in (0, 1, 3, 4, 7):
        prints = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
        for i in range(350, 700):  # copies with up to nine flipped bits
            prints[i] = prints[i - 350]
            for b in rng.choice(64, rng.integers(0, 10), replace=False):
                prints[i] ^= np.uint64(1) << np.uint64(b)
        got = {(int(a), int(b)) for i, j in near_pairs(prints, radius) for a, b in zip(i, j)}
        want = {(i, j) for i in range(700) for j in range(i + 1, 700) if int(prints[i] ^ prints[j]).bit_count() <= radius}
        assert got == want


def test_large_buckets_are_split_without_losing_links(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(10) | (rng.getrandbits(12) << 40) for _ in range(300)]
    prints = sorted({p for p in prints})
    frame = spark.createDataFrame([(p,) for p in prints], "simhash long")
    want = plain_groups(prints, prints)
    for bands in (5, 6):
        found = connected_components(print_links(frame, bands=bands, block=40), "a", "b").collect()
        low = {r.node: r.component for r in found}
        assert [low.get(p, p) for p in prints] == want


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = chain + star + chain[:5] + [(b, a) for a, b in star[:5]] + [(7000, 7000), (None, 3), (4, None)]
    random.Random(2).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == 300
    assert {(r.node, r.component) for r in found} == {(i, 1) for i in range(1, 201)} | {(i, 1000) for i in range(1000, 1100)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0

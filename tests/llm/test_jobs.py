"""The corpus jobs and the pipeline on a small stored corpus, every column against a plain
count in Python. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tillsight.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
ENDINGS = {"en": ["ing", "th", "wh"], "de": ["ung", "sch", "ß"], "ru": ["ов", "ть", "щ"]}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The location of the stored tables, and the (id, text, language) of the documents."""
    rng = random.Random(12)

    def prose(lang, n):
        letters = "абвгдеиклмно" if lang == "ru" else "abdegilmnorstu"
        words = ["".join(rng.choices(letters, k=rng.randint(1, 6))) + rng.choice(ENDINGS[lang]) for _ in range(n)]
        return " ".join(w + rng.choice(["", "", "", ".", ","]) for w in words).capitalize() + "."

    items = [(f"q{i}", prose("en", n)) for i, n in enumerate([40, 12, 25, 3])] + [("empty", ""), ("null", None)]
    docs = [[i, prose(lang, rng.choice([8, 60, 150])), lang] for i, lang in enumerate(rng.choices(list(ENDINGS), k=160))]
    for i in range(0, 30, 3):
        docs[i][1] += " " + " ".join(rng.choice(items[:4])[1].split()[: rng.choice([9, 10, 20])]) + " and more"
    for i in range(40, 60, 2):
        docs[i][1:] = [docs[i + 1][1], docs[i + 1][2]]  # copies
    for i in range(60, 80, 4):
        docs[i][1] += rng.choice([" MIT License, Apache License 2.0.", "\nGNU General Public License\n", " cc-by cc by", "\n# x|y <b>\n# x|y <b>"])
    toxic = rng.sample(range(80, 160), 40)
    for i in toxic:
        docs[i][1] += " you grumblewort"
    docs += [[900, None, None], [901, "", None], [902, " \n", "en"], [903, "12 34!", None], [904, "word " * 9000, None]]
    location = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "src", len(t or "")) for i, t, lang in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{location}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{location}/benchmark.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{location}/labels.parquet")
    return location, docs, items


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_benchmark_passages(spark, corpus):
    location, docs, items = corpus
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    found = by_id(jobs.benchmark_passages(spark, location))
    for doc_id, text, _ in docs:
        words, hit, named = WORD.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= owners
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[doc_id])[1:6] == (len(words), len(hit), len(named), digest, bool(hit)), doc_id


def test_near_duplicate_documents(spark, corpus):
    location, docs, _ = corpus
    prints = {}
    for doc_id, text, _ in docs:
        words = TOKEN.findall(lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    found = by_id(jobs.near_duplicate_documents(spark, location))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_document_languages(spark, corpus):
    location, docs, _ = corpus
    found = by_id(jobs.document_languages(spark, location))
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in found}
    assert {i: r.held_out for i, r in found.items()} == held_out and len(found) == len(docs)
    assert np.mean([found[i].lang_pred == lang for i, t, lang in docs if held_out[i] and i < 160]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in found.values())


def test_packed_documents(spark, corpus):
    location, docs, _ = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = jobs.packed_documents(spark, location).collect()
    want, whole = {}, 0
    for doc_id, text, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        whole += len(ids)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[doc_id, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= -(-whole // 4096) + 1


def test_document_quality(spark, corpus):
    location, docs, _ = corpus
    found = by_id(jobs.document_quality(spark, location))
    for doc_id, text, _ in docs:
        text = text or ""
        words, lines = TOKEN.findall(text), [x for x in text.split("\n") if TOKEN.search(x)]
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(found[doc_id])[1:7] == want and found[doc_id].kept <= (not failed)


def test_document_licenses(spark, corpus):
    location, docs, _ = corpus
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = by_id(jobs.document_licenses(spark, location))
    for doc_id, text, _ in docs:
        words = WORD.findall(lower(text))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, labels, r = [i for i, _ in places], sorted({label for _, label in places}), found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(labels) and set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_severity_and_personal_data(spark, corpus):
    location, docs, _ = corpus
    graded = by_id(jobs.document_severity(spark, location))
    unseen = [graded[i].toxic == ("grumblewort" in t) for i, t, _ in docs if i < 160 and graded[i].held_out]
    assert len(unseen) > 20 and np.mean(unseen) > 0.9 and graded[900].toxic is False
    replaced = by_id(jobs.documents_without_personal_data(spark, location))
    assert {i: r.text for i, r in replaced.items()} == {i: t for i, t, _ in docs}
    assert jobs.surrogate_key() and jobs.surrogate_key() == jobs.surrogate_key()


def test_the_whole_pipeline(spark, corpus):
    location, docs, _ = corpus
    contaminated = {i for i, r in by_id(jobs.benchmark_passages(spark, location)).items() if r.contaminated}
    groups = {i: r.component_id for i, r in by_id(jobs.near_duplicate_documents(spark, location)).items()}
    stay = {i for i, text, _ in docs if re.search(r"[^\W\d_]", text or "") and groups[i] == i and i not in contaminated}
    packed = corpus_pipeline.run(spark, location).collect()
    assert {r.doc_id for r in packed} == stay


def test_stages_without_documents(spark, corpus, scratch):
    location, _, _ = corpus
    none = spark.read.parquet(f"{location}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, location).count() == 0

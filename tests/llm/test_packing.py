"""Packed sequences: exact token ids, gapless, complete and few."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillsight.llm.packing import pack_documents, place, token_bytes

PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def odd_texts():
    rng = random.Random(4)
    parts = ["The", "naïve", "été", "́x", "don't", "WE'LL", "日本語", "a<|endoftext|>b", "<|startoftext|>", "\x1c", " ", "x y", "ΟΔΟΣ", "İ", "12.5%", "\x00", "'s", "﻿", "👩‍👩‍👧", "ﬁ", "K", "ÀÉÎ,", "ßàÿ", "µª", "×", "ÜBER!?", "don", "a.b", "l'été."]
    gaps = [" ", "\n", "\t", "\r\n", "\x0b", "\x0c", "  "]
    return ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(n)) for n in (1, 2, 5, 30, 30, 200)]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(PATH)
    encode = token_bytes(open(PATH, encoding="utf-8").read())
    for text in ["", " ", *odd_texts()]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark):
    rng = random.Random(1)
    texts = [None, "", *odd_texts()] + [" ".join(rng.choice(["one", "two", "Überlänge"]) for _ in range(rng.choice([3, 40, 63, 64, 500]))) for _ in range(300)]
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)] + [(1, texts[1], "clash")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    packed = pack_documents(docs, PATH, capacity=64, with_ids=True, group_size=60).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i or -1, k, at, tuple(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    assert sorted((r.doc_id or -1, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packed) == sorted(want)
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in packed)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_few_more_sequences_than_tokens_need():
    lengths = np.random.default_rng(0).lognormal(6, 1, 8000).astype(int).clip(1, 4096)
    sequence, offset = place(lengths, 4096)
    assert len(set(sequence.tolist())) <= 1.02 * lengths.sum() / 4096
    assert (offset + lengths).max() <= 4096


def test_a_piece_goes_where_the_sum_of_squares_is_smallest():
    capacity, rng = 12, random.Random(2)
    lengths = np.array([rng.randint(1, 12) for _ in range(300)])
    sequence, _ = place(lengths, capacity)
    filled = {}

    def squares(state):
        gaps = [capacity - f for f in state.values() if f < capacity]
        return sum(gaps.count(g) ** 2 for g in set(gaps))

    for size, at in zip(lengths.tolist(), sequence.tolist()):
        choices = [k for k, f in filled.items() if f + size <= capacity] + [len(filled)]
        results = [squares({**filled, k: filled.get(k, 0) + size}) for k in choices]
        filled[at] = filled.get(at, 0) + size
        assert squares(filled) == min(results)

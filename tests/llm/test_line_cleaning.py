"""Text measures against a plain count, and the verdicts on lines and documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillsight.llm.line_cleaning import clean_lines, text_measures

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    covered = {j for i, g in enumerate(grams) if seen[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if word.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(8)
    parts = ["a", "b", "The", "été", "日本", "#x%", " ", "\x1f", "👍🏽", "<br>", "\x00"]
    gaps = [" ", "\n", "\n\n", "\t", " \n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n ", "one", "one two", "a a a a", " ".join(f"w{i % 20_011}" for i in range(60_000))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in text_measures(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_lines_and_documents_are_judged(spark):
    sentence = "Rain is expected along the coast tonight."
    prose = "\n".join([
        "The committee met on Monday and discussed the budget at some length before it voted.",
        "Two new roads will open next spring, one of them along the old railway line.",
        "Nobody had looked at the bridge since it was painted; its piers need repair (urgently).",
        "School meals stay free for children whose parents earn less than average.",
        "Finally, water prices rise by a tenth, which several members called unfair.",
    ])
    menu = "Home | Products | About\nClick here to read more.\nWIN!! BIG!! NOW!! FREE!!\nno sentence at all"
    texts = {1: prose, 2: f"{menu}\n\n{prose}", 3: "\n".join([menu] * 9) + "\n" + sentence, 4: "Too short.", 5: "again and again " * 40 + ".", 6: None, 7: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert got[1].clean_text == prose and got[1].lost == 0 and got[1].kept
    assert got[2].clean_text == f"\n{prose}" and 0 < got[2].lost < 0.5 and got[2].kept
    assert got[3].lost > 0.5 and not got[3].kept
    assert [got[i].base_failed for i in (4, 5, 6, 7)] == [True] * 4 and got[6].clean_text is None
    assert clean_lines(docs.limit(0)).count() == 0


def test_quotations_and_dots_in_words_are_no_menus(spark):
    prose = [
        "Le maire a dit « nous verrons » avant de partir, puis « rien ne presse » en revenant le soir.",
        "Он сказал «да», потом «нет».",
        "»Ja«, sagte sie, »aber nicht heute«.",
        "El títol «Una «nova» vida» i «Mar» són d'ella.",
        "L'excel·lent col·legi és a prop.",
        "nous verrons », dit le maire, qui répéta plus tard dans la soirée devant le conseil réuni » sa phrase.",
    ]
    menus = ["Home » Products » About us.", "Inicio · Noticias · Contacto.", "Home › News › More…", "Home | News | More.", "One • two • three.", "Home » «News» » More."]
    docs = spark.createDataFrame([(x,) for x in prose + menus], "text string")
    got = {r.text: r.clean_text for r in clean_lines(docs).collect()}
    assert got == {x: x for x in prose} | {x: "" for x in menus}
    whole = " ".join(f"Le témoin {i} a dit « oui » au juge numéro {i + 1}." for i in range(20))
    assert clean_lines(spark.createDataFrame([(whole,)], "text string")).first().lost == 0


def test_phrases_count_by_their_share_of_the_line(spark):
    prose = [
        "She wanted to read more about the old bridge.",
        "The court found that the shop's terms of use did not bind visitors who never saw them.",
        "Er wollte weiterlesen, doch das Licht ging aus, und niemand fand den Schalter.",
    ]
    furniture = ["Read more.", "Example Inc. 2024. All rights reserved.", "By going on you accept our privacy policy and terms of use.", "Lire la suite…"]
    docs = spark.createDataFrame([(x, "own") for x in prose + furniture], "text string, words string")
    got = {r.text: (r.clean_text, r.words) for r in clean_lines(docs).collect()}
    assert got == {x: (x, "own") for x in prose} | {x: ("", "own") for x in furniture}

"""Surrogates of personal data. All addresses, numbers, names and secrets here are made up for the test."""

from __future__ import annotations

import random
import re

from tillsight.llm import surrogates
from tillsight.llm.surrogates import replace_personal_data

TEXT = (
    "Write to Jürgen.42@mail7.example.com or call +1 (838) 555-7235, 030-555-0199 x. From 97.51.17.173 came "
    "card 4807915762804496; token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\". Frau Erika Muster met Mr. SMITH, "
    "account DE12 3456 7890 1234 5678 90, id 123-45-6789. In 2024, 12.5% of 1,000 stayed."
)


def replaced(spark, rows, key="k"):
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced int")
    return replace_personal_data(docs, key).collect()


def test_each_kind_keeps_its_format(spark):
    row = replaced(spark, [(1, TEXT, 0)])[0]
    assert [r.kind for r in row.replaced] == ["email", "phone", "phone", "ip", "card", "secret", "name-f", "name-m", "iban", "identity"]
    values = [r.surrogate for r in row.replaced]
    formats = [
        r"[A-Z][à-ÿß][a-z]{4}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", r"\+1 \(\d{3}\) \d{3}-\d{4}", r"\d{3}-\d{3}-\d{4}", r"\d+\.\d+\.\d+\.\d+", r"\d{16}",
        r"[0-9a-f]{40}", r"[A-Z][a-z]+ [A-Z][a-z]+", r"[A-Z]+", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", r"\d{3}-\d\d-\d{4}",
    ]
    for value, form in zip(values, formats):
        assert re.fullmatch(form, value), (value, form)
        assert value not in TEXT
    assert values[6].split()[0] in surrogates.FIRST_NAMES["latin", "f"]
    rest = row.text
    for value in values:
        rest = rest.replace(value, "\x00", 1)
    assert rest == re.sub(surrogates_in_python(), "\x00", TEXT)


def surrogates_in_python():
    known = ["Jürgen.42@mail7.example.com", "+1 (838) 555-7235", "030-555-0199", "97.51.17.173", "4807915762804496",
             "04dbebab91ab85687d33eeaaf9ac699e1188f962", "Erika Muster", "SMITH", "DE12 3456 7890 1234 5678 90", "123-45-6789"]
    return "|".join(map(re.escape, known))


def test_same_entity_same_surrogate_and_odd_rows(spark):
    rows = [(1, "a.b@x.org and A.B@X.ORG", 0), (None, "a.b@x.org", 0), (None, "a.b@x.org", 0), (3, None, 0), (4, "", 0), (5, "No data: none.", 0),
            (6, "word " * 200_000 + "a.b@x.org", 0), (7, "call +1 838 555 7235", 0), (8, "call +1 (838) 555-7235", 0), (9, "a" * 100_000, 0)]
    got = sorted(replaced(spark, rows), key=lambda r: (r.doc_id or 0, r.text or ""))
    by_id = {r.doc_id: r.text for r in got}
    one = by_id[None]
    assert len(got) == len(rows) and one != "a.b@x.org" and by_id[1].lower() == f"{one} and {one}".replace(".org and", ".org and").lower()
    assert by_id[6] == "word " * 200_000 + one and by_id[3] is None and by_id[4] == "" and by_id[5] == "No data: none." and by_id[9] == "a" * 100_000
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(by_id[7]) == digits(by_id[8])
    assert {r.text for r in replaced(spark, rows[:1], key="other")} != {by_id[1]}
    assert replaced(spark, []) == []


def test_crowded_surrogates_stay_distinct(spark):
    rng = random.Random(1)
    real = sorted({f"{a}@{b}.de" for a in "abcdefghij" for b in "klmnopqr"})
    rng.shuffle(real)
    rows = [(i % 40, f"from {real[i]} to {real[-i]}.", 0) for i in range(len(real))]
    got = replaced(spark, rows)
    found = [r.surrogate for row in got for r in row.replaced]
    assert len(set(found)) == len(real) and not set(found) & set(real)
    assert all(found.count(s) == 2 for s in set(found))


def test_all_words_of_a_name_and_its_later_mentions(spark):
    texts = [
        "Mr John Smith came. Smith said that John's car is SMITH's. Smithson and blacksmith stay.",
        "Mr Smith left.",
        "Mr John Paul Smith, then Frau Dr. Eva von der Heide and Herr J. Heide; Heide spoke.",
        "Smith and John stay where nobody is introduced.",
        "Monsieur Jean-Luc O'Neil met Jean-Luc.",
    ]
    got = {r.doc_id: r for r in replaced(spark, [(i, t, 0) for i, t in enumerate(texts)])}
    first, last = re.fullmatch(r"Mr (\w+) (\w+) came\. .*", got[0].text).groups()
    assert got[0].text == f"Mr {first} {last} came. {last} said that {first}'s car is {last.upper()}'s. Smithson and blacksmith stay."
    assert last != "Smith" and first != "John" and got[1].text == f"Mr {last} left."
    more = re.fullmatch(r"Mr (\w+) (\w+) (\w+), then Frau Dr\. (\w+) von der (\w+) and Herr ([A-Z])\. (\w+); (\w+) spoke\.", got[2].text).groups()
    assert more[2] == last and more[4] == more[6] == more[7] != "Heide" and not {"John", "Paul", "Eva"} & set(more)
    assert got[3].text == texts[3]
    assert re.fullmatch(r"Monsieur (\w+) (\w+) met \1\.", got[4].text) and "Jean" not in got[4].text


def test_bearers_of_one_surname_stay_distinct(spark):
    names = [f"{a}{b}" for a in ("Al", "Be", "Cor", "Da", "Er", "Fa") for b in ("an", "in", "on", "us", "ert")]
    got = replaced(spark, [(i, f"Mr {name} Smith", 0) for i, name in enumerate(names)])
    assert len({r.text for r in got}) == len(names) and len({r.text.split()[-1] for r in got}) == 1


def test_telephone_numbers_of_each_language_beside_ordinary_numbers(spark):
    phones = [
        "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+33612345678", "0033 6 12 34 56 78", "0171 2345678", "030/1234567",
        "(02151) 123456", "+49 (0)171 2345678", "+49 171 2345678", "01712345678", "612 345 678", "612 34 56 78", "91 123 45 67", "+34 612 345 678",
        "8 912 345-67-89", "8 (912) 345-67-89", "89123456789", "+7 912 345-67-89", "1-838-555-7235", "020 7946 0958", "Tel. 612345678",
    ]
    ordinary = [
        "12 345 678", "1 612 345 678", "612 345 678 €", "750 000 000", "612.345.678", "612345678", "01.02.2024 10:30", "2024-01-02", "0.12345678", "1000000",
        "ISBN 0306406152", "10 20 30 40 50", "4294967296", "007", "1999 2000 2001", "3,141592653",
    ]
    got = {r.doc_id: r for r in replaced(spark, [(i, f"See {x} there.", 0) for i, x in enumerate(phones + ordinary)])}
    digits = lambda t: re.sub(r"\D", "", t)
    for i, x in enumerate(phones):
        assert [r.kind for r in got[i].replaced] == ["phone"] and len(digits(got[i].replaced[0].surrogate)) == len(digits(x)), (x, got[i])
    assert [got[i + len(phones)].text for i in range(len(ordinary))] == [f"See {x} there." for x in ordinary]


def test_ordinary_numbers_are_no_cards(spark):
    def with_check_digit(digits):
        doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
        return digits + str(-sum(d // 10 + d % 10 for d in doubled) % 10)

    cards = [with_check_digit(d) for d in ("411111111111111", "378282246310005"[:-1], "555555555555444", "601111111111111")]
    cards += [" ".join(cards[0][i : i + 4] for i in range(0, 16, 4)), "-".join(cards[2][i : i + 4] for i in range(0, 16, 4))]
    ordinary = ["2018 2019 2020 2021", "4006381333931", "1700000000000", cards[0][:-1] + str((int(cards[0][-1]) + 1) % 10), "1234 5678 9012 3456"]
    got = {r.doc_id: r for r in replaced(spark, [(i, f"See {x} and {x}.", 0) for i, x in enumerate(cards + ordinary)])}
    for i, card in enumerate(cards):
        assert [r.kind for r in got[i].replaced] == ["card"] * 2 and card not in got[i].text, card
        assert len({r.surrogate for r in got[i].replaced}) == 1
    assert [got[i + len(cards)].text for i in range(len(ordinary))] == [f"See {x} and {x}." for x in ordinary]
    assert all(not got[i + len(cards)].replaced for i in range(len(ordinary)))

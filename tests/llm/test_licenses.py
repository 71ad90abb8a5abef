"""License detections, their suppression, and base phrases against a plain search."""

from __future__ import annotations

import random
import re
import time

from tillsight.llm.licenses import BASE_PHRASES, PREFILTER, joined_identifier_rules, scan_licenses, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, i + len(p.split()), label) for p, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_base_phrases_match_a_plain_search(spark):
    rng = random.Random(9)
    parts = ["GNU", "general", "public", "License", "apache", "license", "CC", "by", "nc", "MIT", "4.0", "été", "licenses", "the"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", "_"]) for _ in range(rng.randint(1, 80))) for _ in range(250)]
    texts += [None, "", "CC-BY", "cc\x00by", "cc by cc by", "mit license" * 3, "plain words only " * 30_000 + "Apache License"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.base_places]) for r in scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_the_most_specific_rule_stands(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "This work is licensed under the GNU General Public License": ["gpl"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "Released under the MIT License. Parts: BSD 3-Clause License, (c) 2019, All rights reserved.": ["all-rights-reserved", "bsd-3-clause", "mit"],
        "GNU Lesser General Public License v2.1 only": ["lgpl-2.1"],
        "A driving licence is needed.": [],
        "Nothing here.": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.labels for r in scan_licenses(docs).collect()}
    assert got == texts


def test_rules_are_valid_and_pass_the_prefilter():
    rules = signature_rules()
    assert len(rules) > 250
    for keyword, expression, label, priority in rules:
        assert re.compile(expression) and label and 0 < priority <= 100
        assert any(part in expression for part in [*PREFILTER, "cc by"]), expression


def test_identifiers_and_license_texts(spark):
    texts = {
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "SPDX-License-Identifier: ISC": ["isc"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["apache-2.0", "mit"],
        "Under the Expat License.": ["mit"],
        "Permission is hereby granted, free of charge, to any person": ["mit"],
        "Redistribution and use in source and\nbinary forms, with or without": ["bsd"],
        "She studied at MIT and ISC.": [],
        "Under the MIT licence.": ["mit"],
        "GNU general public licence, version 3": ["gpl-3"],
        "European Union Public Licence": ["eupl"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.labels for r in scan_licenses(docs).collect()} == texts


def shortest(expression):
    """A text that the expression matches: optional parts left out, the first of several choices."""
    while (shorter := re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else m[1].split("|")[0], expression, count=1)) != expression:
        expression = shorter
    return re.sub(r".\?", "", expression)


def test_every_rule_is_found_by_a_scan(spark):
    rules = signature_rules() + joined_identifier_rules()
    tagged = "SPDX-License-Identifier: x "
    texts = [tagged * e.startswith("(?:or|and)") + shortest(e) for _, e, _, _ in rules]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: {d.label for d in r.detections} for r in scan_licenses(docs).collect()}
    assert [(rules[i], texts[i]) for i in got if rules[i][2] not in got[i]] == []


def test_time_grows_with_the_number_of_mentions(spark):
    def seconds(mentions):
        docs = spark.createDataFrame([("word MIT License and GPL v3, " * mentions, "x", "y")], "text string, words string, found string")
        start = time.perf_counter()
        row = scan_licenses(docs).first()
        assert (row.words, row.found, len(row.base_places), len(row.detections)) == ("x", "y", mentions, 2 * mentions)
        assert row.base_places[-1].start == 6 * mentions - 5
        return time.perf_counter() - start

    fixed, half, whole = seconds(10), seconds(8_000), seconds(16_000)
    assert whole - fixed < 3 * (half - fixed) + 2

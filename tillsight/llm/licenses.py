"""License scans with ordered signature rules, in built-in SQL functions only.

A rule is a regular expression over the words of a text, with a keyword that must
occur before the expression is tried, a label and a priority. Rules are combined
from the names of licenses, their versions, and the ways in which texts refer to
them. Of overlapping detections only the best stays: one inside a longer one goes,
and of two on the same words the one with the higher priority wins. Rules also match
British spelling ("licence"); base phrases are taken literally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import beside

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licenses by name: label, keyword, expression over lower-case words, known versions.
NAMES = [
    ("gpl", "general public license", r"(?:gnu )?general public license", ["1", "2", "3"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3"]),
    ("lgpl", "lesser general public", r"(?:gnu )?lesser general public license", ["2 1", "3"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2 1", "3"]),
    ("agpl", "affero", r"(?:gnu )?affero general public license", ["1", "3"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1", "3"]),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license", ["1 1", "1 2", "1 3"]),
    ("apache", "apache", r"apache(?: software)? license", ["1 0", "1 1", "2 0"]),
    ("mit", "mit", r"mit(?: x11)? license", []),
    ("mit", "expat", r"expat(?: x11)? license", []),
    ("bsd", "bsd", r"(?:(?:new|modified|simplified|original) )?bsd(?: style)? license", []),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?", []),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?", []),
    ("isc", "isc", r"isc license", []),
    ("mpl", "mozilla", r"mozilla public license", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", r"eclipse public license", ["1 0", "2 0"]),
    ("eupl", "european union public", r"european union public license", ["1 1", "1 2"]),
    ("ogl", "open government", r"open government license", ["1 0", "2 0", "3 0"]),
    ("ms-pl", "microsoft public", r"microsoft public license", []),
    ("cecill", "cecill", r"cecill(?: free software)? license", ["1 0", "2 0", "2 1"]),
    ("bsl", "business source", r"business source license", ["1 1"]),
    ("sspl", "server side public", r"server side public license", ["1"]),
    ("upl", "universal permissive", r"universal permissive license", ["1 0"]),
    ("opl", "open publication", r"open publication license", ["1 0"]),
    ("cddl", "common development", r"common development and distribution license", ["1 0", "1 1"]),
    ("artistic", "artistic", r"artistic license", ["1 0", "2 0"]),
    ("boost", "boost", r"boost software license", ["1 0"]),
    ("zlib", "zlib", r"zlib(?: libpng)? license", []),
    ("psf", "python software", r"python software foundation license", ["2"]),
    ("odbl", "open database", r"open database license", ["1 0"]),
    ("ofl", "open font", r"(?:sil )?open font license", ["1 0", "1 1"]),
    ("unlicense", "unlicense", r"(?:the )?unlicense", []),
    ("wtfpl", "wtfpl", r"wtfpl", ["2"]),
    ("cc0", "cc0", r"cc0(?: universal)?", ["1 0"]),
    ("public-domain", "public domain", r"(?:released into|dedicated to|in) the public domain", []),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved", []),
    *(
        (f"cc-by{dash}", "creative commons", f"creative commons attribution{long}(?: license)?", ["1 0", "2 0", "2 5", "3 0", "4 0"])
        for dash, long in [("", ""), ("-sa", " share ?alike"), ("-nd", " no ?deriv(?:ative)?s"), ("-nc", " non ?commercial"),
                           ("-nc-sa", " non ?commercial share ?alike"), ("-nc-nd", " non ?commercial no ?deriv(?:ative)?s")]
    ),
    *((f"cc-by{x}", "cc by", f"cc by{x.replace('-', ' ')}", ["1 0", "2 0", "2 5", "3 0", "4 0"]) for x in ["", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd"]),
]

# SPDX identifiers as words, with their labels. They are common words, and count only in
# texts with an SPDX tag: after the tag, or joined to another identifier.
SPDX = "spdx license identifier"
IDENTIFIERS = {
    "mit": "mit", "mit 0": "mit-0", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "wtfpl": "wtfpl", "0bsd": "0bsd",
    "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "bsd 4 clause": "bsd-4-clause",
    "apache 1 0": "apache-1.0", "apache 1 1": "apache-1.1", "apache 2 0": "apache-2.0",
    "gpl 1 0": "gpl-1", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 0": "lgpl-2.0", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3",
    "agpl 1 0": "agpl-1", "agpl 3 0": "agpl-3", "gfdl 1 1": "gfdl-1.1", "gfdl 1 2": "gfdl-1.2", "gfdl 1 3": "gfdl-1.3",
    "mpl 1 0": "mpl-1.0", "mpl 1 1": "mpl-1.1", "mpl 2 0": "mpl-2.0", "epl 1 0": "epl-1.0", "epl 2 0": "epl-2.0",
    "eupl 1 1": "eupl-1.1", "eupl 1 2": "eupl-1.2", "cddl 1 0": "cddl-1.0", "cddl 1 1": "cddl-1.1",
    "artistic 1 0": "artistic-1.0", "artistic 2 0": "artistic-2.0", "bsl 1 0": "boost-1.0", "psf 2 0": "psf-2", "python 2 0": "psf-2",
    "odbl 1 0": "odbl-1.0", "ofl 1 0": "ofl-1.0", "ofl 1 1": "ofl-1.1", "cc0 1 0": "cc0-1.0",
    **{f"cc by{x.replace('-', ' ')} {v}": f"cc-by{x}-{v.replace(' ', '.')}" for x in ["", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd"] for v in ["1 0", "2 0", "2 5", "3 0", "4 0"]},
}

# Characteristic sentences of license texts and notices: label, keyword, expression.
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("boost-1.0", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "nor the names of", r"nor the names of (?:its|the) contributors may be used to endorse or promote products"),
    ("apache-2.0", "except in compliance", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", "this library is free software", r"this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "this source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "permission is granted to anyone", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck", r"do what the fuck you want to public license"),
    ("gpl", "you should have received", r"you should have received a copy of the gnu general public license"),
    ("lgpl", "you should have received", r"you should have received a copy of the gnu lesser general public license"),
    ("agpl", "you should have received", r"you should have received a copy of the gnu affero general public license"),
    ("gfdl", "permission is granted to copy", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mit", "above copyright notice and this permission", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("epl", "accompanying materials are made available", r"this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "common development", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("cc0", "copyright and related", r"has waived all copyright and related or neighboring rights to this work in the public domain"),
    ("no-license", "no license", r"no license is granted(?: or implied)?"),
    ("proprietary", "license agreement", r"(?:end user|software) license agreement"),
    ("proprietary", "non transferable", r"non exclusive non transferable license"),
]

# Ways to refer to a license: what stands before its name, and the priority (0 to 100).
REFERENCES = [
    (r"(?:re)?(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?", 90),
    ("", 60),
]

# In lower case, some part of every rule or base phrase; texts without any are not searched.
PREFILTER = ["licens", "licenc", "gpl", "cc0", "wtfpl", "reserved", "domain", "creative", "clause", "permission", "redistribut", "contributors"]
CC_BY = "(?i)cc" + NOT_WORD + "by"
CHUNK = 128
# A detection has at most some 30 words, and few rules match at one place.
NEAR = 256


def signature_rules() -> list[tuple[str, str, str, int]]:
    """(keyword, expression, label, priority), the most specific rules first."""
    rules = [(SPDX, f"{SPDX} {name}(?: or later| only)?", label, 100) for name, label in IDENTIFIERS.items()]
    rules += [(keyword, sentence, label, 95) for label, keyword, sentence in SENTENCES]
    for before, priority in REFERENCES:
        for label, keyword, name, versions in NAMES:
            for version in versions:
                named = f"{before}{name}(?: version| v)? ?v?{version.removesuffix(' 0')}(?: 0)?(?: or(?: any)? later(?: version)?| only)?"
                rules.append((keyword, named, f"{label}-{version.replace(' ', '.')}", priority + 5))
            rules.append((keyword, before + name, label, priority))
    return rules


def joined_identifier_rules() -> list[tuple[str, str, str, int]]:
    """Rules for the further identifiers of an SPDX expression, tried only in texts with a tag."""
    return [(SPDX, f"(?:or|and) {name}(?: or later| only)?", label, 100) for name, label in IDENTIFIERS.items()]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _totals_before(numbers: Column) -> Column:
    """For every place the sum of the numbers before it: sums of whole chunks, then of the
    places before it in its own, so that long lists are not gone through for every place."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda x, y: x + y)
    chunk = lambda i: F.slice(numbers, i * CHUNK + 1, F.lit(CHUNK))
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / CHUNK).cast("int")), lambda i: total(chunk(i)))
    starts = lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i)))
    within = lambda i: total(F.slice(numbers, i - i % CHUNK + 1, i % CHUNK))
    return _bound(_bound(chunks, starts), lambda before: F.transform(numbers, lambda _, i: F.get(before, F.floor(i / CHUNK).cast("int")) + within(i)))


def _places(words: Column, expression: Column) -> Column:
    """(start, stop) in words of every match in ``words``, which begins and ends with a blank."""
    parts = F.split(words, F.concat(F.lit("(?<= )(?="), expression, F.lit(" )")))
    gaps = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    hit = lambda part: gaps(F.call_function("regexp_extract", part, F.concat(F.lit("^(?:"), expression, F.lit(") ")), F.lit(0)))
    place = lambda part, before: F.struct((before - 1).alias("start"), (before - 1 + hit(part)).alias("stop"))
    located = lambda found: F.zip_with(found, _bound(F.transform(found, gaps), _totals_before), place)
    none = F.expr("cast(array() as array<struct<start:int,stop:int>>)")
    return _bound(parts, lambda found: F.when(F.size(found) > 1, F.filter(located(found), lambda d: d.stop > d.start)).otherwise(none))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda d: F.struct(d.start.alias("start"), d.stop.alias("stop"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``base_places`` (start, stop and label of every base
    phrase), ``detections`` (start, stop, label and priority of the rules' matches
    that no better one covers), ``base_labels``, ``labels`` and ``license_score``
    (the best priority as a share of 100; 0.5 if there are base phrases only).

    Words are runs of digits, letters and any character beyond ASCII, A-Z in lower
    case; positions count words from 0. Every row is scanned by itself. A null text
    counts as empty. Columns of the added names are replaced.
    """
    added = ["n_words", "base_places", "detections", "base_labels", "labels", "license_score"]
    return beside(docs, text_col, added, _scanned)


def _scanned(texts: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    hint = F.contains(F.lower(text), F.lit("cc")) & text.rlike(CC_BY)
    for part in PREFILTER:
        hint = hint | F.contains(F.lower(text), F.lit(part))
    words = F.when(hint, F.regexp_replace(F.concat(F.lit(" "), F.translate(text, upper, lower), F.lit(" ")), NOT_WORD, " "))
    rules = F.array(*(F.struct(F.lit(k).alias("keyword"), F.lit(e).alias("expression"), F.lit(n).alias("label"), F.lit(p).alias("priority")) for k, e, n, p in signature_rules() + joined_identifier_rules()))
    found = F.flatten(
        F.transform(
            F.filter(rules, lambda r: F.contains("spelt", r.keyword)),
            lambda r: F.transform(
                _places(F.col("spelt"), r.expression),
                lambda d: F.struct(d.start.alias("start"), d.stop.alias("stop"), r.label.alias("label"), r.priority.alias("priority")),
            ),
        )
    )
    better = lambda d, e: (
        (e.start <= d.start) & (e.stop >= d.stop) & ((e.stop - e.start > d.stop - d.start) | (e.priority > d.priority))
    )
    # In order of their start, whatever covers a detection is close to it.
    near = lambda i: F.slice("found", F.greatest(i - NEAR, F.lit(0)) + 1, F.lit(2 * NEAR + 1))
    repeated = lambda d, i: d.eqNullSafe(F.get("found", i - 1))
    standing = F.filter("found", lambda d, i: ~repeated(d, i) & ~F.exists(near(i), lambda e: better(d, e)))
    base = F.flatten(F.array(*(_labelled(_places(F.col("words"), F.lit(phrase)), label) for phrase, label in BASE_PHRASES.items())))
    empty_base = F.expr("cast(array() as array<struct<start:int,stop:int,label:string>>)")
    empty_found = F.expr("cast(array() as array<struct<start:int,stop:int,label:string,priority:int>>)")
    names = lambda column: F.transform(column, lambda d: d.label)
    return (
        texts.withColumn("n_words", F.regexp_count(text, F.lit(WORD)).cast("long"))
        .withColumn("words", words)
        .withColumn("spelt", F.replace("words", F.lit("licenc"), F.lit("licens")))
        .withColumn("found", F.when(F.col("words").isNotNull(), F.array_sort(found)))
        .withColumn("base_places", F.when(F.col("words").isNotNull(), F.array_sort(base)).otherwise(empty_base))
        .withColumn("detections", F.coalesce(standing, empty_found))
        .withColumn("base_labels", F.array_sort(F.array_distinct(names("base_places"))))
        .withColumn("labels", F.array_sort(F.array_distinct(F.concat("base_labels", names("detections")))))
        .withColumn(
            "license_score",
            F.coalesce(F.array_max(F.transform("detections", lambda d: d.priority / 100)), F.when(F.size("base_places") > 0, F.lit(0.5)), F.lit(0.0)),
        )
    )

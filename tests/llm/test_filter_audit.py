"""The filter audit against a brute-force run of all 120 orders, and its sketches."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tillsight.llm import jobs
from tillsight.llm.filter_audit import audit_filters, slice_count, with_possible_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(row, rows):
    """The filters that a document fails, judged one by one."""
    doc_id, text, words = row[0], row[1] or "", WORD.findall(row[1] or "")
    earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
    checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
              bool(re.search(r"[#$%&*|]", text)), earlier]
    return {name for name, fails in zip("ABCDE", checks) if fails}


def brute_force(rows, good, toxic):
    found, shapley = {}, Counter()
    marked = [(row[2] or "", row[0], failed(row, rows)) for row in rows]
    for order in map("".join, permutations("ABCDE")):
        for part in {m[0] for m in marked}:
            left = [m for m in marked if m[0] == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[2]]
                left = [m for m in left if name not in m[2]]
                failing = sum(name in m[2] for m in everyone)
                found[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(m[2] == {name} for m in everyone),
                    sum(m[1] in good for m in gone), sum(m[1] in toxic for m in gone))
                shapley[part, name] += len(gone)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_every_order_equals_brute_force(spark, scratch):
    rng = random.Random(2)
    long = lambda: " ".join(f"w{rng.randint(0, rng.choice([40, 900]))}" for _ in range(rng.choice([150, 200, 260])))
    texts = [long() + rng.choice(["", "", " #", " ÀÉ", " " + "SHOUTED " * 9]) for _ in range(60)] + ["", None, "\x0b \t", "w x"]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(150)]
    rows += [rows[3], rows[3], (4, texts[0], "a"), (None, texts[1], "b"), (None, texts[1], "b")]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(100)] + [(5, 1, 1), (5, 0, 0), (None, 1, 1), (9999, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.filter_interactions(spark, scratch).collect()}
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    assert got == brute_force(rows, good, toxic)


def test_sketches_clear_unique_texts_and_never_a_repeat(spark):
    copied = F.concat(F.lit("copy "), F.pmod("id", F.lit(500)))
    texts = spark.range(30_000).select("id", F.when(F.col("id") % 100 < 5, copied).otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    marked = with_possible_repeats(texts)
    found = marked.groupBy((F.col("id") % 100 < 5).alias("copied")).agg(F.avg(F.col("_possible").cast("int")).alias("share"), F.count("*").alias("n"))
    shares = {r.copied: (r.share, r.n) for r in found.collect()}
    assert shares[True] == (1, 1500) and shares[False][1] == 28_500 and shares[False][0] < 0.02
    assert [slice_count(n) for n in (0, 4096, 4097, 10**12)] == [1, 1, 2, 1 << 14]


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, part int, mask int")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0

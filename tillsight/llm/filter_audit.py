"""How filters of a corpus overlap, and what each removes in every order of applying them.

Every document gets a mask with one bit per filter it fails. Counts per mask answer every
question about orders: a document survives a set of filters if its mask has none of their
bits, so the survivors of all sets of filters are sums of mask counts, and what a filter
removes at some place is the difference of two of them.

The one filter that needs other documents asks for an identical text with a smaller id. A
counting Bloom filter prepares it: each task counts hashed positions of its texts, the
counts are merged, and a text with a position that was counted once is certainly unique.
Only the others are shuffled, and their whole texts compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SLICE_BITS = 16  # counters of a slice
LARGEST_SKETCH_BITS = 30  # 128 MB once only "more than one" is kept of each counter
COUNTERS_PER_TEXT = 16
PLACES = 4  # counters of a text, all in one slice


def fails_alone(text: str = "text") -> list[Column]:
    """The conditions A to D: short texts, few different words, many capitals, odd symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words = F.size(words)
    return [
        n_words < 200,
        100 * F.size(F.array_distinct(words)) < 50 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        F.col(text).rlike(r"[#$%&*|]"),
    ]


def slice_count(texts: int) -> int:
    """Slices of the sketch: a power of two that grows with the number of texts up to a
    fixed size. Beyond it fewer texts are cleared; results are the same."""
    wanted = max(1, texts * COUNTERS_PER_TEXT - 1).bit_length()
    return 1 << max(0, min(wanted, LARGEST_SKETCH_BITS) - SLICE_BITS)


def places_of(key):
    """The counters of a text within its slice, all different; ``key`` is an array of
    unsigned numbers or a column."""
    if isinstance(key, Column):
        first, step = F.shiftrightunsigned(key, 48), F.shiftrightunsigned(key, 32).bitwiseOR(F.lit(1))
        return [(first + i * step.bitwiseAND(F.lit(0xFFFF))).bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(PLACES)]
    first, step = key >> np.uint64(48), key >> np.uint64(32) | np.uint64(1)
    return [first + np.uint64(i) * step & np.uint64(0xFFFF) for i in range(PLACES)]


def merged_sketches(keys: DataFrame, slices: int) -> DataFrame:
    """``slice, repeated``: which counters of each slice counted more than once over all
    ``keys`` (one column of 64-bit hashes), 64 of them to a long."""

    def sketch(key: np.ndarray) -> pd.DataFrame:
        """Per slice the counters in use, doubled, plus one if they counted more than once."""
        at = (key & np.uint64(slices - 1)) << np.uint64(SLICE_BITS)
        found, counts = np.unique(np.concatenate([at | place for place in places_of(key)]), return_counts=True)
        owner = (found >> np.uint64(SLICE_BITS)).astype(np.int32)
        coded = ((found & np.uint64(0xFFFF)) * np.uint64(2)).astype(np.uint32) + (counts > 1)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        parts = np.split(coded.astype(np.uint32), starts[1:])
        return pd.DataFrame({"slice": owner[starts], "counted": [p.tobytes() for p in parts]})

    def sketches(batches):
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            n += len(batch)
            if n >= 1_000_000:
                yield sketch(np.concatenate(waiting))
                waiting, n = [], 0
        if n:
            yield sketch(np.concatenate(waiting))

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        coded = np.frombuffer(b"".join(parts["counted"]), np.uint32)
        counts = np.bincount(coded >> 1, (coded & 1) + 1, minlength=1 << SLICE_BITS)
        words = np.packbits(counts > 1, bitorder="little").view(np.int64)
        return pd.DataFrame({"slice": parts["slice"].iloc[:1], "repeated": [words]})

    return keys.mapInPandas(sketches, "slice int, counted binary").groupBy("slice").applyInPandas(merged, "slice int, repeated array<long>")


def with_possible_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column ``text``) and their hash ``_key``, marked ``_possible``
    unless the sketches show that no other row has the same text."""
    slices = slice_count(texts.count())
    keyed = texts.withColumn("_key", F.xxhash64("text"))
    sketch = merged_sketches(keyed.select("_key"), slices)
    keyed = keyed.withColumn("slice", F.col("_key").bitwiseAND(F.lit(slices - 1)).cast("int"))
    seen = [F.getbit(F.get("repeated", F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1 for place in places_of(F.col("_key"))]
    # At most 2 ** LARGEST_SKETCH_BITS bits, whatever the number of texts.
    return keyed.join(F.broadcast(sketch), "slice").withColumn("_possible", reduce(Column.__and__, seen)).drop("slice", "repeated")


def mask_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """``part, mask, n, good, toxic``: documents of each part by the filters they fail (bit
    0 for A to bit 4 for E), and how many of them are labelled good and toxic."""
    texts = docs.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = with_possible_repeats(texts)
    firsts = marked.where("_possible").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("doc_id", F.xxhash64("text").alias("_key"), F.lit(True).alias("_first")).where("doc_id is not null")
    alone = reduce(Column.__add__, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(fails_alone())])
    flagged = marked.select("doc_id", "part", "_key", "_possible", alone.alias("alone"))
    rated = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).cast("int").alias(c) for c in ("quality", "toxic")])
    repeated = F.col("_possible") & F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return (
        flagged.join(firsts, ["doc_id", "_key"], "left")
        .join(rated, "doc_id", "left")
        .groupBy("part", (F.col("alone") + F.when(repeated, 16).otherwise(0)).alias("mask"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from mask counts."""
    everything, bits = (1 << len(FILTERS)) - 1, [1 << i for i in range(len(FILTERS))]
    survivors = lambda measure: F.array(
        *[F.sum(F.when(F.col("mask").bitwiseAND(F.lit(chosen)) == 0, F.col(measure)).otherwise(0)) for chosen in range(everything + 1)]
    )
    by_part = counts.groupBy("part").agg(*[survivors(c).alias(c) for c in ("n", "good", "toxic")])

    def over_all_orders(bit: int) -> Column:
        """What a filter removes, over all orders: by the set of filters before it."""
        before = [chosen for chosen in range(everything + 1) if not chosen & bit]
        orders = lambda chosen: factorial(chosen.bit_count()) * factorial(len(FILTERS) - 1 - chosen.bit_count())
        return reduce(Column.__add__, [orders(s) * (F.get("n", F.lit(s)) - F.get("n", F.lit(s | bit))) for s in before])

    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (
        by_part.withColumn("shapleys", F.array(*map(over_all_orders, bits)))
        .withColumn("only", F.array(*[F.get("n", F.lit(everything - bit)) - F.get("n", F.lit(everything)) for bit in bits]))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("place", F.ascii(F.substring("filter_order", F.col("step"), F.lit(1))) - ord(FILTERS[0]))
        .withColumn("bits", F.transform(F.split("filter_order", ""), lambda name: F.get(F.array(*map(F.lit, bits)), F.ascii(name) - ord(FILTERS[0]))))
    )
    first = lambda n: F.aggregate(F.slice("bits", F.lit(1), n), F.lit(0), lambda total, bit: total + bit)
    steps = steps.withColumn("before", first(F.col("step") - 1)).withColumn("after", first(F.col("step")))
    lost = lambda measure: F.get(measure, "before") - F.get(measure, "after")
    failing = F.get("n", F.lit(0)) - F.get("n", F.col("after") - F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("n", "after").alias("kept"),
        lost("n").alias("removed"),
        (failing - lost("n")).alias("redundant"),
        F.get("only", "place").alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shapleys", "place").alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """How five filters interact on ``docs`` (``doc_id, text`` and ``part_col``), per part,
    order of applying them and step.

    A: under 200 words; B: under half of the words different; C: over 2 % capitals A to Z;
    D: holds one of ``#$%&*|``; E: a row with a smaller id has the same text. A null text
    counts as empty, a null part as the part ''. Rows without an id never fail E, and of
    repeated rows with one id none is later than the other. ``labels`` (``doc_id, quality,
    toxic``) may lack documents or repeat them; one label of 1 is enough. Without documents
    the result is empty.
    """
    return audit_orders(mask_counts(docs, labels, part_col))

"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of the 64-bit hashes
of its word shingles have it set, so similar texts differ in few bits. Documents
whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form a group.

Candidates: the 64 bits are cut into ``bands``; fingerprints within the radius
agree in at least ``bands - radius`` of them, so comparing the fingerprints that
share such a choice of bands misses no link. Within a bucket the fingerprints are
compared bit-sliced: one plane per bit position holds that bit of all
fingerprints, and bitwise carry-save counters add up the differences of 64
distances per machine word. A block is given up once all of its distances exceed
the radius.

Scale: equal fingerprints are compared once, whatever their number of copies, and those
of very many rows reach them by broadcast instead of meeting in one task. A
bucket larger than ``block`` is cut into parts, and every pair of parts is a task
of its own. A bucket returns at most one link per fingerprint (a spanning tree of
what it found), never all pairs. Buckets grow with the corpus; from some ten million
different texts on, more ``bands`` are taken, which keep them small at the price of
more rows to shuffle (15 to 70 per fingerprint instead of 5).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.shared import extended
from tillsight.sources.locations import written

SEED = 42
COMMON = 1000  # a fingerprint is common if more than one row in so many has it
PLANES_PER_LOOK = 8  # planes added between two looks at whether a block can be given up


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no word."""
    words = text.lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = min(shingle, len(words)) - 1
    starts = [0, *(ends[: len(words) - first - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[first:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row i holds bit i of all fingerprints, 64 of them per word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    padded = np.zeros((64, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, : len(prints)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def near_pairs(prints: np.ndarray, radius: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints that differ in at most ``radius``
    bits, a block of ``rows`` fingerprints against all later ones at a time."""
    planes = bit_planes(prints)
    differing = int(np.bitwise_or.reduce(prints) ^ np.bitwise_and.reduce(prints))
    planes_used = [i for i in range(64) if differing >> i & 1]
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius  # the counters overflow at radius + 1
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for at in range(0, len(prints), rows):
        mine, later = prints[at : at + rows], planes[:, at // 64 :]
        lanes = np.arange(at // 64 * 64, at // 64 * 64 + later.shape[1] * 64)
        own = np.arange(at, at + len(mine))
        unused = (lanes[None, :] <= own[:, None]) | (lanes >= len(prints))[None, :]
        beyond = np.packbits(unused, axis=1, bitorder="little").view(np.uint64)
        counters = [np.full(beyond.shape, full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        for step, i in enumerate(planes_used):
            flip = (np.uint64(0) - (mine >> np.uint64(i) & np.uint64(1)))[:, None]
            carry = later[i][None, :] ^ flip
            for counter in counters:
                overflow = counter & carry
                counter ^= carry
                carry = overflow
            beyond |= carry
            if step % PLANES_PER_LOOK == PLANES_PER_LOOK - 1 and (beyond == full).all():
                break
        else:
            near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            if len(i):
                yield own[i], lanes[j]


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per fingerprint, joining all that chains of near pairs join."""
    group = np.arange(len(prints))
    for i, j in near_pairs(prints, radius):
        while True:
            a, b = group[i], group[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id_col, simhash`` (a long) per row of ``docs``; a null text has fingerprint 0."""

    def each(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [id_col, "simhash"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(each, extended(rows.select(id_col), "simhash long"))


def print_links(distinct: DataFrame, radius: int = 4, bands: int = 5, block: int = 1024) -> DataFrame:
    """``a, b``: links between the different fingerprints in column ``simhash`` that
    connect exactly those within ``radius`` bits of each other, directly or by chains."""
    cuts = [64 * i // bands for i in range(bands + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    chosen = [sum(c) for c in combinations(masks, bands - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keys = distinct.select(
        "simhash",
        F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.col("simhash").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                            for i, m in enumerate(signed)))).alias("k"),
    ).select("simhash", "k.table", "k.key")
    large = written(keys.groupBy("table", "key").count().where(F.col("count") > block), "simhash-buckets")
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    dealt = (
        keys.join(large, ["table", "key"], "left")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("table", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .agg(F.collect_list("simhash").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def compare(batches):
        for batch in batches:
            lists = batch.column(0)
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            offsets = lists.offsets.to_numpy()
            found = [spanning_links(values[s:e], radius) for s, e in zip(offsets, offsets[1:])]
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def bands_for(prints: int, radius: int) -> int:
    """As few bands as keep buckets to some thousand fingerprints: more bands compare longer
    keys, but store every fingerprint more often. Links are the same with any number."""
    enough = (b for b in range(radius + 1, 2 * radius) if prints >> 64 * (b - radius) // b <= 4096)
    return next(enough, max(2 * radius, radius + 1))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    radius: int = 4,
    bands: int | None = None,
    block: int = 1024,
) -> DataFrame:
    """``id_col, simhash, component_id`` for every row of ``docs``; ``component_id``
    is the smallest id among the documents that links reach, its own included.

    Words are runs of non-blank characters, A-Z in lower case. A text of fewer words
    than a shingle is one shingle; a text without words, or null, has fingerprint 0,
    which links like any other. Repeated rows stay and share a group. A row whose id
    is null is compared like the others; only if a whole group has no id is its
    ``component_id`` null. Other columns of ``docs`` are not used.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "simhash-prints")
    distinct = written(prints.groupBy("simhash").agg(F.min(id_col).alias("first"), F.count("*").alias("copies")), "simhash-distinct")
    different, rows = distinct.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    groups = connected_components(print_links(distinct, radius, bands or bands_for(different, radius), block), "a", "b")
    members = groups.withColumnRenamed("node", "simhash").join(distinct, "simhash")
    lowest = members.groupBy("component").agg(F.min("first").alias("lowest"))
    resolved = members.join(lowest, "component").select("simhash", "lowest")
    ids = distinct.join(resolved, "simhash", "left").select("simhash", F.coalesce("lowest", "first").alias("component_id"), "copies")
    ids = written(ids, "simhash-groups")
    # Fewer than COMMON fingerprints can be common, so they fit a broadcast; no other has
    # enough rows to burden the task that joins it.
    is_common = F.col("copies") * COMMON > rows
    common = F.broadcast(ids.where(is_common).drop("copies"))
    others = prints.join(common, "simhash", "left_anti").join(ids.where(~is_common), "simhash")
    return prints.join(common, "simhash").unionByName(others.drop("copies")).select(id_col, "simhash", "component_id")

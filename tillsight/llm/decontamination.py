"""Finding benchmark passages in training documents by winnowing.

A passage counts as found when a document has ``window`` consecutive words of a
benchmark item (or all words of an item that is shorter). Both sides are
fingerprinted alike: of any ``window - gram + 1`` consecutive word groups of
``gram`` words, the one with the smallest hash is kept. Two texts that share
``window`` words therefore keep at least one common group, and about a quarter of
all groups is enough to find every shared passage. Where fingerprints meet, the
match is extended word by word to both sides; it counts if it reaches ``window``
words.

Scale: documents are read once. A bitmap of fixed size with the benchmark's
fingerprints drops nearly all others where they arise, so what is joined and
shuffled follows the matches. Passages that many items share are joined once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import extended
from tillsight.sources.locations import written

GRAM = 5
BITMAP_BITS = 24
BROADCAST_ROWS = 100_000  # fingerprints with their context words, at most some 20 MB
# Words are runs of digits, ASCII letters and all characters beyond ASCII; A-Z count as a-z.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or b >= 97 and b <= 122 or b >= 128 for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = _IN_WORD[np.frombuffer(text, np.uint8)]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, from running sums over the whole text."""
    room = 1 << max(12, len(text).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_FOLDED[np.frombuffer(text, np.uint8)] * _powers(_BASE, room)[: len(text)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, room)[starts])


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per group of ``size`` consecutive words."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size if len(total) else 0):
        total = total * np.uint64(_BASE) + words[i : i + len(total)]
    return _mixed(total)


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``window`` consecutive ones, ties included."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i : i + len(lowest)] |= hashes[i : i + len(lowest)] == lowest
    return np.flatnonzero(kept)


def _prints(texts: DataFrame, window: int, short: list[int] | None, bitmap: np.ndarray | None) -> DataFrame:
    """Per row of (id, text): its number of words on one row, then a row per kept
    fingerprint with its words and up to ``window - GRAM`` words on either side,
    nearest first. ``short``: lengths under ``window`` that are searched in full;
    None means the text is an item, which is one such group itself if it is short."""
    reach = window - GRAM

    def each(batches):
        for batch in batches:
            row, out = [], []
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                text = value.as_py() or b""
                starts, ends = word_spans(text)
                n = len(starts)
                row.append(i)
                out.append((n, None, None, None, None, None, None))
                if not n:
                    continue
                hashed = word_hashes(text, starts, ends)
                kinds = [(GRAM, reach)] if n >= window else []
                kinds += [(size, 0) for size in ([n] if short is None else short) if size < window and size <= n]
                for size, around in kinds:
                    grams = gram_hashes(hashed, size) ^ np.uint64(around)
                    kept = winnowed(grams, reach + 1) if around else np.arange(len(grams))
                    if bitmap is not None:
                        cell = grams[kept] >> np.uint64(64 - BITMAP_BITS)
                        kept = kept[bitmap[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1) == 1]
                    for at in kept.tolist():
                        first, last = max(0, at - around), min(n, at + size + around)
                        words = [text[s:e].lower().decode() for s, e in zip(starts[first:last].tolist(), ends[first:last].tolist())]
                        lead = at - first
                        row.append(i)
                        out.append((n, int(grams[at].view(np.int64)), at, size, " ".join(words[lead : lead + size]), words[:lead][::-1], words[lead + size :]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int32())), *columns], names)

    names = [texts.columns[0], "n_words", "hash", "at", "size", "gram", "before", "after"]
    added = "n_words long, hash long, at long, size int, gram string, before array<string>, after array<string>"
    return texts.mapInArrow(each, extended(texts.select(texts.columns[0]), added))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Which leading bits of hashes occur: 2 MB, however many fingerprints there are."""
    cell = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(63).cast("int"))
    words = prints.groupBy(F.shiftright(cell, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return bitmap.view(np.uint64)


def _agreeing(a: str, b: str, reach: int) -> Column:
    """How many leading words two lists have in common."""
    same, total = F.lit(True), F.lit(0)
    for i in range(reach):
        same = same & F.coalesce(F.get(a, F.lit(i)) == F.get(b, F.lit(i)), F.lit(False))
        total = total + same.cast("int")
    return total


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """``id_col, n_words, n_hit, spans, items`` per document: its words, those inside
    a shared passage, the passages as (start, stop) in words, and the items they
    come from.

    Words are runs of digits, letters and any character beyond ASCII, A-Z in lower
    case. A null or empty text has no words, and an item without words matches
    nothing. Every row is judged by itself, also if it shares its id or has none. An
    item without an id marks words but is not listed. Other columns are not used. ``window`` must be
    larger than 5.
    """
    reach = window - GRAM
    item_prints = _prints(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), window, None, None)
    keys = ["hash", "size", "gram"]
    targets = written(
        item_prints.where("hash is not null")
        .groupBy(*keys, F.col("before").alias("item_before"), F.col("after").alias("item_after"), (F.col("n_words") >= window).alias("extends"))
        .agg(F.collect_set("item").alias("items")),
        "benchmark-prints",
    )
    short = sorted(r.size for r in targets.where("not extends").select(F.col("size")).distinct().collect())
    # Rows of the same id and text have the same result: they are told apart by their number only.
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = _prints(docs.select(row.alias("row"), text_col), window, short, _bitmap(targets))
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    start = F.col("at") - _agreeing("before", "item_before", reach)
    stop = F.col("at") + F.col("size") + _agreeing("after", "item_after", reach)
    hit = F.col("extends").isNotNull() & (~F.col("extends") | (stop - start >= window))
    spans = F.array_sort("found")
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc.end, s.stop).alias("end"),
            (acc.total + F.greatest(F.lit(0).cast("long"), s.stop - F.greatest(acc.end, s.start))).alias("total"),
        ),
        lambda acc: acc.total,
    )
    return (
        found.join(targets, keys, "left")
        .groupBy("row")
        .agg(
            F.count_if(F.col("hash").isNull()).alias("rows"),
            F.max("n_words").alias("n_words"),
            F.collect_set(F.when(hit, F.struct(start.alias("start"), stop.alias("stop")))).alias("found"),
            F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("items"))))).alias("items"),
        )
        .select("row.id", "n_words", covered.alias("n_hit"), spans.alias("spans"), "items", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select(F.col("id").alias(id_col), "n_words", "n_hit", "spans", "items")
    )

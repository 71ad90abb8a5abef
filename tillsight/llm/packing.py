"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized, ended by a marker and, only if longer than a sequence,
cut into pieces. Pieces are then placed by the sum-of-squares rule: a piece goes
where the sum, over every possible gap size, of the squared number of open
sequences with that gap becomes smallest. The rule keeps many different gaps
open, so later pieces find one that they fill exactly.

Scale: only lengths travel, not texts. The pieces are dealt at random into groups
of about ``group_size``, each packed by a task of its own; a group leaves one to
three sequences more than its tokens need, whatever the size of the corpus. The
shortest quarter of a group is placed last, longest first, to close the gaps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import extended
from tillsight.sources.locations import written

CACHED_WORDS = 800_000  # words whose token ids a worker remembers, about 150 MB

# Byte-level vocabularies write bytes without a visible Latin-1 character as the characters from 256 on.
_INVISIBLE = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_INVISIBLE)}


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its token ids as little-endian 32-bit numbers.

    For tokenizers that lower-case, drop white space and split letters from the rest:
    a text's ids are those of its words in turn, so each word is tokenized once and
    remembered. Words of Latin-1 letters need nothing but the vocabulary's merges.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge = tokenizer.model.tokenize
    numbers = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    known: dict[bytes, bytes] = {}

    def learn(missing: list[bytes]) -> None:
        spelled = [w.decode() for w in missing]
        encoding = tokenizer.encode("\n".join(spelled), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        starts = np.array([s for s, _ in encoding.offsets], np.int64)
        bounds = [0, *np.searchsorted(starts, np.cumsum([len(w) + 1 for w in spelled])).tolist()]
        known.update((w, ids[s:e].tobytes()) for w, s, e in zip(missing, bounds, bounds[1:]))

    def encode(text: bytes) -> bytes:
        words = text.split()
        if missing := set(words).difference(known):
            if len(known) > CACHED_WORDS:  # frequent words were met first and stay
                for word in list(known)[CACHED_WORDS // 2 :]:
                    del known[word]
                missing = set(words).difference(known)
            parts = [(w, body := w.rstrip(b".,;:!?"), w[len(body) :], body.decode()) for w in missing]
            plain = [p for p in parts if p[3].isalpha() and max(p[3]) <= "ÿ"]
            if others := missing.difference(w for w, *_ in plain) | {tail for _, _, tail, _ in plain if tail}:
                learn(list(others))
            for word, _, tail, letters in plain:
                ids = b"".join([numbers[t.id] for t in merge(letters.lower().encode().decode("latin-1").translate(BYTE_LETTERS))])
                known[word] = ids + known[tail] if tail else ids
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32`` and, if asked for, the ids
    themselves (``ids``, little-endian 32-bit) per piece of every document."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")
    rows = docs.select(id_col, text_col)
    schema = f"piece int, start long, length long, ids_crc32 long{', ids binary' if with_ids else ''}"
    names = [id_col, *(part.split()[0] for part in schema.split(", "))]

    def each(batches):
        encode = token_bytes(tokenizer_json)
        for batch in batches:
            row, pieces = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = encode(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    pieces.append((k, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names) - 1])
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), kinds)] if pieces else [pa.array([], t) for t in kinds[: len(names) - 1]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int32())), *columns], names)

    return rows.mapInArrow(each, extended(rows.select(id_col), schema))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each length, placed in the given order."""
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    open_with: dict[int, list[int]] = {}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        # What each choice adds to the sum of squares; a filled sequence leaves it.
        change = np.where(gaps[size:capacity] > 0, 2 * (gaps[: capacity - size] - gaps[size:capacity]) + 2, np.iinfo(np.int64).max)
        if size < capacity and gaps[size]:
            change[0] = 1 - 2 * gaps[size]
        best = int(change.argmin()) if len(change) else -1
        if best >= 0 and change[best] <= 2 * gaps[capacity - size] + 1:
            gap = size + best
            at = open_with[gap].pop()
            gaps[gap] -= 1
        else:
            gap, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            gaps[gap - size] += 1
            open_with.setdefault(gap - size, []).append(at)
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    group_size: int = 16384,
) -> DataFrame:
    """The pieces of ``token_pieces`` with their ``sequence_id`` and ``offset``.

    Every row of ``docs`` is packed, repeated ones too; a null or empty text is its
    end marker alone. The pieces of a sequence follow each other without gaps from
    offset 0. Sequence ids are unique but not consecutive. Other columns are not used.
    """
    found = token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id, with_ids)
    pieces = written(found.withColumn("deal", F.rand()), "token-pieces")
    groups = max(1, round(pieces.count() / group_size))

    def pack(key, table):
        table = table.sort_by("deal")
        lengths = table.column("length").to_numpy()
        short = lengths <= np.quantile(lengths, 0.25)
        order = np.concatenate([np.flatnonzero(~short), np.flatnonzero(short)[np.argsort(-lengths[short], kind="stable")]])
        sequence, offset = place(lengths[order], capacity)
        table = table.take(pa.array(order)).drop_columns(["deal", "group"])
        return table.append_column("sequence_id", pa.array(key[0].as_py() * 2**32 + sequence)).append_column("offset", pa.array(offset))

    schema = extended(pieces.drop("deal"), "sequence_id long, offset long")
    return pieces.withColumn("group", F.floor(F.col("deal") * groups)).groupBy("group").applyInArrow(pack, schema)

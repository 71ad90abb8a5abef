"""Token counts that follow edits without tokenizing whole documents again.

A byte-pair tokenizer first splits a text into pre-tokens, and pre-tokens are encoded
independently. Each document keeps a segment tree over runs of pre-tokens: a node
holds the characters and tokens below it. An edit is located by descending the tree;
the text is split again from two runs before it until a split falls on an old
boundary behind it, which proves that the rest is unchanged. Only that region is
encoded and dealt back to its runs, and the sums on its way to the root are updated.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import extended

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 32  # pre-tokens per leaf
CACHED_PIECES = 400_000


class PieceCounter:
    """Splits texts into pre-tokens and remembers how many tokens each has."""

    def __init__(self, ranks: str):
        import regex
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def counts(self, pieces: list[str]) -> list[int]:
        if missing := set(pieces).difference(self.known):
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
                missing = set(pieces)
            self.known.update((p, len(self.encoding.encode_ordinary(p))) for p in missing)
        return list(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_counter(ranks: str) -> PieceCounter:
    return PieceCounter(ranks)


def runs_of(pieces: list[str], counter: PieceCounter, most: int | None = None) -> np.ndarray:
    """The (characters, tokens) of even runs of about ``RUN`` pre-tokens, at most ``most`` runs."""
    if not pieces:
        return np.zeros((0, 2), np.int64)
    each = np.array([list(map(len, pieces)), counter.counts(pieces)]).T
    count = min(-(-len(pieces) // RUN), most or len(pieces))
    return np.add.reduceat(each, np.arange(count) * len(pieces) // count)


class TokenTree:
    """Sums of characters and tokens over the runs of a text; row 1 is the root, row
    ``leaves + i`` is run i."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.leaves = sums, len(sums) // 2

    @classmethod
    def of(cls, text: str, counter: PieceCounter) -> TokenTree:
        tree = cls(np.zeros((2, 2), np.int64))
        tree.build(runs_of(counter.split.findall(text), counter))
        return tree

    def build(self, runs: np.ndarray) -> None:
        """Makes the tree anew over runs whose sums are known."""
        leaves = 1 << max(0, (len(runs) - 1).bit_length())
        sums = np.zeros((2 * leaves, 2), np.int64)
        sums[leaves : leaves + len(runs)] = runs
        level = leaves
        while level > 1:
            sums[level // 2 : level] = sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self.sums, self.leaves = sums, leaves

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def run_at(self, char: int) -> tuple[int, int]:
        """The run that holds a character, and where the run starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if char - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, run: int, chars: int, tokens: int) -> None:
        node = run + self.leaves
        change = (chars, tokens) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, at: int, removed: int, inserted: str, counter: PieceCounter) -> tuple[str, int]:
        """Replaces ``removed`` characters from ``at`` on by ``inserted``. Returns the new
        text and the number of pre-tokens encoded."""
        at = min(max(at, 0), len(text))
        end = min(at + max(removed, 0), len(text))
        new = text[:at] + inserted + text[end:]
        shift = len(new) - len(text)
        first, start = self.run_at(at)
        for _ in range(2):  # a split may depend on what follows it
            while first and start:
                first -= 1
                size = int(self.sums[self.leaves + first, 0])
                start -= size
                if size:
                    break
        last, boundary = first, start + int(self.sums[self.leaves + first, 0])
        pieces, position = [], start
        for match in counter.split.finditer(new, start):
            while last + 1 < self.leaves and (boundary < end or boundary + shift < position):
                last += 1
                boundary += int(self.sums[self.leaves + last, 0])
            if boundary >= end and position == boundary + shift and position > start:
                break
            pieces.append(match.group())
            position = match.end()
        else:
            last = self.leaves - 1
        self.deal(first, last, pieces, counter)
        return new, len(pieces)

    def deal(self, first: int, last: int, pieces: list[str], counter: PieceCounter) -> None:
        """Puts pre-tokens in place of the runs from ``first`` to ``last``. Runs stay short
        however many edits come: when they no longer fit, the tree is built anew from the
        sums of all runs, without encoding any other text."""
        room = last - first + 1
        if len(pieces) > room * RUN * 3 // 2:
            old = self.sums[self.leaves :]
            runs = np.concatenate([old[:first], runs_of(pieces, counter), old[last + 1 :]])
            self.build(runs[runs[:, 0] > 0])
            return
        runs = runs_of(pieces, counter, room)
        for i in range(room):
            new = runs[i] if i < len(runs) else np.zeros(2, np.int64)
            if (self.sums[self.leaves + first + i] != new).any():
                self.put(first + i, *new)


def count_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_tree``, the tree's sums as 64-bit numbers.

    Columns of these names are replaced. A null text counts as empty. ``ranks_path`` is
    a file of byte-pair ranks, one base64 token and its rank per line."""
    ranks = Path(ranks_path).read_text(encoding="ascii")
    rows = docs.drop("n_tokens", "token_tree")
    at = rows.columns.index(text_col)

    def each(batches):
        counter = piece_counter(ranks)
        for batch in batches:
            trees = [TokenTree.of(t.as_py() or "", counter) for t in batch.column(at)]
            columns = [pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.sums.tobytes() for t in trees], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_tokens", "token_tree"])

    return rows.mapInArrow(each, extended(rows, "n_tokens long, token_tree binary"))


def apply_edits(counted: DataFrame, ranks_path: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """The result of ``count_tokens`` with the edits of each row made: its text, tree and
    ``n_tokens`` are up to date, and ``n_encoded`` says how many pre-tokens it took.

    ``edits_col`` holds an array of (at, removed, inserted), positions in characters of
    the text that the edits before it left; positions beyond the text mean its end.
    Null edits change nothing; a null text becomes text if something is inserted.
    """
    ranks = Path(ranks_path).read_text(encoding="ascii")
    rows = counted.drop("n_encoded")
    names = rows.columns

    def each(batches):
        counter = piece_counter(ranks)
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts, sums = columns[text_col].to_pylist(), columns["token_tree"].to_pylist()
            encoded, counts = [0] * len(texts), columns["n_tokens"].to_pylist()
            for i, edits in enumerate(columns[edits_col]):
                tree = TokenTree(np.frombuffer(sums[i], np.int64).reshape(-1, 2).copy())
                for edit in edits.as_py() or []:
                    if edit is None:
                        continue
                    text, n = tree.edit(texts[i] or "", edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "", counter)
                    texts[i] = text if text or texts[i] is not None else None
                    encoded[i] += n
                sums[i], counts[i] = tree.sums.tobytes(), tree.tokens
            columns |= {text_col: pa.array(texts, pa.string()), "token_tree": pa.array(sums, pa.binary()), "n_tokens": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(encoded, pa.int64())], [*names, "n_encoded"])

    return rows.withColumn(text_col, F.col(text_col)).mapInArrow(each, extended(rows, "n_encoded long"))

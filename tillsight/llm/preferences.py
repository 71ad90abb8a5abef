"""Quality of documents learned from preferences, by the Bradley-Terry model.

Every document has a score, and the chance that one is preferred to another is the
logistic function of the difference of their scores. Scores are a weighted sum of text
measures, so the loss of a pair depends on the difference of two feature vectors only:
what all documents have in common never counts, and no absolute grade is needed.

Scores have no zero point. A cut is set where as large a share of the scores lies below
it as the preferences reject.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.decontamination import gram_hashes, word_hashes, word_spans
from tillsight.llm.shared import extended

# Kinds of bytes: small letters and all of other scripts, capitals, digits, white space,
# and each other ASCII character by itself.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.array([
    0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 4 + _MARKS.index(b) if b in _MARKS else 3
    for b in range(256)
])
KINDS = 4 + len(_MARKS)
MEASURES = 7


def features(text: bytes) -> np.ndarray:
    """How a UTF-8 text is written: the square roots of the shares of all pairs of kinds of
    neighbouring bytes, and measures of its words and their repetition."""
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    starts, ends = word_spans(text)
    found = np.zeros(KINDS * KINDS + MEASURES, np.float32)
    found[: KINDS * KINDS] = np.sqrt(pairs / max(1, pairs.sum()))
    if len(starts):
        words = word_hashes(text, starts, ends)
        n, different = len(words), len(np.unique(words))
        triples = gram_hashes(words, 3)
        lengths = ends - starts
        found[KINDS * KINDS :] = (
            np.log1p(n) / 10,
            different / n,
            np.log(different) / np.log(n + 1),
            (words[1:] == words[:-1]).mean() if n > 1 else 0,
            1 - len(np.unique(triples)) / len(triples) if len(triples) else 0,
            lengths.mean() / 20,
            (lengths == 1).mean(),
        )
    return found


@dataclass(frozen=True)
class PreferenceModel:
    """The weight of every feature."""

    weights: np.ndarray

    def score(self, found: np.ndarray) -> float:
        return float(found @ self.weights)


def fit(vectors: np.ndarray, better: np.ndarray, worse: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> PreferenceModel:
    """Maximum likelihood with weight decay for pairs of rows, of which that in ``better``
    was preferred to that in ``worse``; by the Adam method on all pairs at once."""
    spread = vectors.std(axis=0) + 0.01  # measures that hardly vary get little say
    scaled = vectors / spread
    weights, mean, square = (np.zeros(vectors.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        scores = scaled @ weights
        doubt = 1 / (1 + np.exp(np.clip(scores[better] - scores[worse], -30, 30)))
        pull = np.bincount(better, doubt, len(scores)) - np.bincount(worse, doubt, len(scores))
        gradient = decay * weights - pull @ scaled / len(better)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return PreferenceModel(weights / spread)


def drawn_pairs(grades: np.ndarray, partners: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For every row ``partners`` others drawn at random, without those of the same grade:
    the places of the better and of the worse ones."""
    one = np.repeat(np.arange(len(grades)), partners)
    other = np.random.default_rng(seed).integers(0, len(grades), len(one))
    first = grades[one] > grades[other]
    unequal = grades[one] != grades[other]
    return np.where(first, one, other)[unequal], np.where(first, other, one)[unequal]


def train_preference_model(graded: DataFrame, text_col: str = "text", grade_col: str = "grade", sample_rows: int = 6000, partners: int = 20) -> PreferenceModel | None:
    """Learns to prefer texts of higher grades, from about ``sample_rows`` rows of
    ``graded``, as many of each grade as there are. Rows without text or grade are left
    out. None if fewer than two grades are left."""
    usable = graded.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).dropna()
    sizes = {r.grade: r["count"] for r in usable.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return None
    shares = F.create_map(*(F.lit(x) for grade, n in sorted(sizes.items()) for x in (grade, min(1.0, sample_rows / len(sizes) / n))))
    draw = F.pmod(F.xxhash64("text", F.lit("preference sample")), F.lit(1_000_000)) / 1_000_000

    def vectors(batches):
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["found", "grade"])

    sample = usable.where(draw < F.element_at(shares, F.col("grade"))).mapInArrow(vectors, "found binary, grade int")
    rows = sorted((r.grade, bytes(r.found)) for r in sample.collect())
    better, worse = drawn_pairs(np.array([g for g, _ in rows], np.int64), partners)
    if not len(better):
        return None
    return fit(np.frombuffer(b"".join(f for _, f in rows), np.float32).reshape(len(rows), -1), better, worse)


def score_by_preference(docs: DataFrame, model: PreferenceModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``preference``, the score of every whole text, which replaces a column
    of that name. It is null for texts without a word, and for all without a model."""
    rows = docs.drop("preference")
    at = rows.columns.index(text_col)

    def each(batches):
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column(at).cast(pa.binary()))
            scores = [model.score(features(t)) if model and len(word_spans(t)[0]) else None for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "preference"])

    return rows.mapInArrow(each, extended(rows, "preference double"))


def quantile_cut(scores: DataFrame, share: float, score_col: str = "preference", gap: float = 0.005) -> float | None:
    """The score with ``share`` of ``scores`` below it: midway between those half a percent
    of the rows below and above that place, so that it does not touch either side of a gap."""
    around = [min(max(share + d, 0.0), 1.0) for d in (-gap, gap)]
    found = scores.agg(F.percentile_approx(score_col, around, 100_000)).first()[0]
    return None if found is None else sum(found) / 2

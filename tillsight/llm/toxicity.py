"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered: 0 is harmless, each further grade is worse. One set of
word weights gives a text its position on a scale, and one threshold per step between
grades cuts the scale: the probability of at least grade k is the logistic function
of the position minus threshold k. Their sum is the expected severity.

Features are the different words of a text and their beginnings of several lengths, so
that inflected and compound forms of a word share what is learned about it. Few of them
tell anything about severity: a penalty on the size of weights leaves all others at zero,
or the model would learn the ordinary words of its few toxic texts by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.decontamination import word_hashes, word_spans
from tillsight.llm.shared import extended

BITS = 20
BEGINNINGS = (4, 5, 6, 7, 9)


def features(text: bytes) -> np.ndarray:
    """The different hashed features of a UTF-8 text, sorted."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, np.int32)
    found = [word_hashes(text, starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        found.append(word_hashes(text, starts[longer], starts[longer] + size) * np.uint64(2 * size + 1))
    return np.unique((np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass(frozen=True)
class SeverityModel:
    """The weight of every feature, and the thresholds between the grades in order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """The probabilities of grades 1, 2, ... or worse."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.1, sparsity: float = 5e-4, seen_in: int = 4) -> SeverityModel:
    """Maximum likelihood with few weights other than zero, by the Adam method on all rows
    at once. Every grade has the same say, however many rows it has. Features in fewer
    than ``seen_in`` rows get no weight."""
    seen = np.bincount(np.concatenate(rows), minlength=1 << BITS)
    rows = [r[seen[r] >= seen_in] for r in rows]
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    levels, each = int(grades.max()), np.arange(len(rows))
    edge = np.zeros((len(rows), 1))
    sizes = np.bincount(grades)
    say = len(rows) / (np.count_nonzero(sizes) * sizes[grades])
    lowest = np.arange(1.0, levels + 1)  # a text without any known word is harmless
    # One vector holds the weights and, after them, the thresholds.
    state = np.concatenate([np.zeros(len(used)), lowest])
    mean, square = np.zeros(len(state)), np.zeros(len(state))
    for step in range(1, steps + 1):
        weights, thresholds = state[: len(used)], state[len(used) :]
        position = np.bincount(row, weights[column], minlength=len(rows))
        reach = 1 / (1 + np.exp(np.clip(thresholds - position[:, None], -30, 30)))
        # The chance of a grade is that of reaching it less that of reaching the next one.
        chance = np.maximum(np.hstack([edge + 1, reach])[each, grades] - np.hstack([reach, edge])[each, grades], 1e-12)
        slope = np.hstack([edge, reach * (1 - reach), edge])
        enter, leave = say * slope[each, grades] / chance, say * slope[each, grades + 1] / chance
        down = np.bincount(column, (leave - enter)[row], minlength=len(used)) / len(rows)
        moved = [enter[grades == k].sum() - leave[grades == k - 1].sum() for k in range(1, levels + 1)]
        gradient = np.concatenate([down, np.array(moved) / len(rows)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        state = state - pace * mean / (1 - 0.9**step)
        weights, shrink = state[: len(used)], pace[: len(used)] * sparsity
        state[: len(used)] = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
        state[len(used) :] = np.maximum(np.sort(state[len(used) :]), lowest)
    full = np.zeros(1 << BITS, np.float32)
    full[used] = state[: len(used)]
    return SeverityModel(full, state[len(used) :])


def train_severity_model(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", sample_rows: int = 6000) -> SeverityModel | None:
    """Learns from about ``sample_rows`` rows of ``labelled``, as many of each grade as
    there are. Rows without text or grade are left out. None if fewer than two grades
    are left."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where("text is not null and grade >= 0")
    sizes = {r.grade: r["count"] for r in usable.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return None
    shares = F.create_map(*(F.lit(x) for grade, n in sorted(sizes.items()) for x in (grade, min(1.0, sample_rows / len(sizes) / n))))
    draw = F.pmod(F.xxhash64("text", F.lit("severity sample")), F.lit(1_000_000)) / 1_000_000

    def vectors(batches):
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["found", "grade"])

    sample = usable.where(draw < F.element_at(shares, F.col("grade"))).mapInArrow(vectors, "found binary, grade int")
    rows = sorted((r.grade, bytes(r.found)) for r in sample.collect())
    known = sorted({g for g, _ in rows})
    if len(known) < 2 or not any(f for _, f in rows):
        return None
    return fit([np.frombuffer(f, np.int32) for _, f in rows], np.array([g for g, _ in rows]))


def grade_severity(docs: DataFrame, model: SeverityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (the expected grade) and ``severity_grade`` (the highest
    grade that is more likely reached than not), which replace columns of those names.

    Whole texts are graded, each row by itself. A text that is null or has no words is
    harmless: 0. Without a model both columns are null.
    """
    rows = docs.drop("severity", "severity_grade")
    at = rows.columns.index(text_col)

    def each(batches):
        for batch in batches:
            severity, grade = [None] * batch.num_rows, [None] * batch.num_rows
            for i, text in enumerate(batch.column(at).cast(pa.binary()) if model else []):
                found = features(text.as_py() or b"")
                chances = model.at_least(found) if len(found) else np.zeros(1)
                severity[i], grade[i] = float(chances.sum()), int((chances >= 0.5).sum())
            columns = [*batch.columns, pa.array(severity, pa.float64()), pa.array(grade, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "severity", "severity_grade"])

    return rows.mapInArrow(each, extended(rows, "severity double, severity_grade int"))

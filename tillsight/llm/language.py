"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each position of the
codewords a linear classifier over character n-grams tells the two signs apart.
A text gets the language whose codeword is nearest to the classifiers' outputs,
each counted by how well that classifier did for that language in training, so a
few wrong classifiers do not change the answer. When the second nearest codeword
is almost as near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import extended

BUCKETS = 4096
UNDETERMINED = "und"
# Bytes of a lower-cased text: ASCII letters and all of other scripts stay, the rest is a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, a vector of length 1."""
    raw = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "ignore"), np.uint8)]
    grams = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    blank = (raw[:-1] == 32) & (raw[1:] == 32)
    counts = np.bincount(grams[~(blank[:-1] | blank[1:])], minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """One row of plus and minus ones per class: all different splits for up to seven
    classes, else random splits, enough for codewords that differ in many places."""
    if classes <= 7:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, classes - 1)) if -1 in rest]
        return np.array(splits or [(1,) * classes], np.float32).T
    random = np.random.default_rng(classes)
    return random.choice(np.array([-1, 1], np.float32), (classes, 15 * classes.bit_length()))


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, classifier weights and each classifier's trust per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The weighted loss of each language for each feature vector."""
        outputs = vectors @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-outputs[:, None, :] * self.codes[None, :, :])
        return (loss * self.trust[None, :, :]).sum(axis=2)


def fit(vectors: np.ndarray, languages: list[str], smoothing: float = 0.05) -> LanguageModel:
    """Ridge classifiers for every position of the codewords, all from one solution."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    truth = np.array([names.index(x) for x in languages], np.int64)
    rows = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    targets = codes[truth]
    dual = np.linalg.solve(rows @ rows.T + smoothing * np.eye(len(rows), dtype=np.float32), targets)
    weights = (rows.T @ dual).astype(np.float32)
    right = np.sign(rows @ weights) == targets
    trust = np.array([right[truth == k].mean(axis=0) for k in range(len(names))]) + 1e-3
    return LanguageModel(names, codes, weights, trust / trust.sum(axis=1, keepdims=True))


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2000
) -> LanguageModel | None:
    """Learns from about ``sample_rows`` rows of ``labelled``, as many of each language
    as there are; rows without text or language are left out. None if none is left."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    each = sample_rows / len(sizes)
    shares = F.create_map(*(F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, each / n))))
    draw = F.pmod(F.xxhash64("text", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = usable.where(F.col("text").isNotNull()).where(draw < F.element_at(shares, F.col("lang")))

    def vectors(batches):
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            kept = [(features(t).tobytes(), lang) for t, lang in zip(texts, langs) if has_letter(t)]
            yield pa.RecordBatch.from_pylist([{"vector": v, "lang": x} for v, x in kept], pa.schema({"vector": pa.binary(), "lang": pa.string()}))

    rows = sorted(map(tuple, sample.mapInArrow(vectors, "vector binary, lang string").collect()), key=lambda r: (r[1], bytes(r[0])))
    if not rows:
        return None
    return fit(np.frombuffer(b"".join(v for v, _ in rows), np.float32).reshape(len(rows), -1), [x for _, x in rows])


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", doubt: float = 0.6) -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``lang_score`` (0 to 1) and
    ``lang_ambiguous`` (the score is under ``doubt``), which replace columns of
    those names.

    Whole texts are judged. A text that is null or has no letter is ``und`` with
    score 0, as is every text when there was nothing to learn from.
    """
    added = ["lang_pred", "lang_score", "lang_ambiguous"]
    rows = docs.drop(*added)
    at = rows.columns.index(text_col)

    def each(batches):
        for batch in batches:
            lang, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for i, value in enumerate(batch.column(at)):
                text = value.as_py()
                if model is None or not has_letter(text):
                    continue
                distance = model.distances(features(text)[None, :])[0]
                best = int(distance.argmin())
                lang[i], score[i] = model.languages[best], 1 / np.exp(8 * (distance[best] - distance)).sum()
            columns = [*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(score < doubt)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return rows.mapInArrow(each, extended(rows, "lang_pred string, lang_score double, lang_ambiguous boolean"))

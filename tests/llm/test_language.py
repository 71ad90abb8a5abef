"""Language identification: held-out accuracy, ambiguity and odd rows."""

from __future__ import annotations

import random

import numpy as np

from tillsight.llm.language import codewords, fit, identify_language, train_language_model

WORDS = {
    "en": "the of and that with this from they were which their would there about people",
    "de": "der und nicht mit sich auch werden einer schon über können zwischen während straße",
    "fr": "les des une est pour dans que sur avec cette être même leurs depuis où très",
    "ru": "что это как все они был для под над если только когда потому",
}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 60)), lang, 1) for i in range(600) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int")
    model = train_language_model(docs.where("doc_id % 4 <> 2"), sample_rows=400)
    result = identify_language(docs.where("doc_id % 4 = 2"), model)
    assert result.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score", "lang_ambiguous"]
    found = result.collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.99
    assert np.mean([r.lang_ambiguous for r in found]) < 0.05
    odd = [(None, None), (None, None), (1, ""), (2, "12 %% ²½ _"), (3, "the of and that " * 100_000), (None, "x")]
    got = identify_language(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got[:5]] == ["und"] * 4 + ["en"]
    assert [r.lang_score for r in got[:4]] == [0] * 4 and got[5].lang_pred in WORDS
    assert all(0 <= r.lang_score <= 1 for r in got)


def test_a_text_in_two_languages_is_ambiguous(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(sentence(rng, x, 40), x) for _ in range(60) for x in WORDS], "text string, lang string")
    model = train_language_model(docs)
    mixed = spark.createDataFrame([(WORDS["en"] + " " + WORDS["de"],)], "text string")
    plain = spark.createDataFrame([(WORDS["en"],)], "text string")
    assert identify_language(mixed, model).first().lang_score < identify_language(plain, model).first().lang_score


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("text", None), (None, "en")], "text string, lang string")
    assert train_language_model(docs) is None
    assert [r.lang_pred for r in identify_language(docs, None).collect()] == ["und", "und"]
    assert identify_language(docs.limit(0), None).count() == 0


def test_one_wrong_classifier_does_not_change_the_answer():
    vectors = np.repeat(np.eye(4, 4096, dtype=np.float32), 5, axis=0)
    model = fit(vectors, [x for x in "abcd" for _ in range(5)])
    outputs = model.codes.copy()
    for k in range(4):
        for b in range(outputs.shape[1]):
            flipped = outputs[k].copy()
            flipped[b] *= -1
            loss = (np.exp(-flipped * model.codes) * model.trust).sum(axis=1)
            assert loss.argmin() == k


def test_codewords_differ():
    for n in (1, 2, 4, 7, 8, 60):
        codes = codewords(n)
        assert len({tuple(r) for r in codes.tolist()}) == n or n == 1

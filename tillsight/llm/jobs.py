"""The corpus operations applied to the tables of a location.

Each job takes a SparkSession and the location of the tables (one Parquet dataset
per table, ``{location}/{table}.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import find_benchmark_passages
from tillsight.llm.filter_audit import audit_filters
from tillsight.llm.language import LanguageModel, identify_language, train_language_model
from tillsight.llm.licenses import scan_licenses
from tillsight.llm.line_cleaning import clean_lines
from tillsight.llm.packing import pack_documents
from tillsight.llm.preferences import quantile_cut, score_by_preference, train_preference_model
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.surrogates import replace_personal_data
from tillsight.llm.toxicity import grade_severity, train_severity_model
from tillsight.llm.whitening import whiten
from tillsight.sources.locations import written


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Per document the words that lie in passages of benchmark items, and a digest of the items."""
    found = find_benchmark_passages(table(spark, location, "documents"), table(spark, location, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the smallest id of their group."""
    found = near_duplicates(table(spark, location, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """A quarter of the documents, by id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_model(spark: SparkSession, location: str) -> LanguageModel | None:
    """Learned from the labelled documents that are not held out."""
    return train_language_model(table(spark, location, "documents").where(~held_out()))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document with a score, and whether it was in doubt."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return identify_language(docs, language_model(spark, location)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous")
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return pack_documents(table(spark, location, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text measures of every document and whether line-first cleaning keeps it."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.col("lost").alias("share_removed")
    )


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that every document names, and where."""
    found = scan_licenses(table(spark, location, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base_places").cast("long").alias("n_base"),
        F.array_min(F.transform("base_places", lambda p: p.start)).cast("long").alias("first_word"),
        F.array_max(F.transform("base_places", lambda p: p.start)).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


@lru_cache(maxsize=1)
def _key_of_this_run() -> str:
    return secrets.token_hex(32)


def surrogate_key() -> str:
    """The secret that surrogates are drawn with: SURROGATE_KEY, which keeps them the same
    from run to run, or else one that nobody knows and that ends with this process."""
    return os.environ.get("SURROGATE_KEY") or _key_of_this_run()


def documents_without_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key()).withColumn("n_replaced", F.size("replaced").cast("long"))


def document_severity(spark: SparkSession, location: str) -> DataFrame:
    """The expected severity of toxic language in every document, learned from the labelled
    ones that are not held out; their label tells two grades apart, harmless and toxic."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    labels = table(spark, location, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("grade"))
    sizes = {r.grade: r["count"] for r in labels.where("grade is not null").groupBy("grade").count().collect()}
    # About 3,000 labels of each grade are chosen before the texts are joined, few enough to broadcast.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for grade, n in sizes.items():
        chosen = chosen | ((F.col("grade") == grade) & (draw < min(1.0, 3000 / n)))
    graded = grade_severity(docs, train_severity_model(docs.join(F.broadcast(labels.where(chosen)), "doc_id")))
    toxic = (F.col("severity_grade") > 0).alias("toxic")
    return graded.select("doc_id", "severity", "severity_grade", toxic, held_out().alias("held_out"))


def document_preferences(spark: SparkSession, location: str, accepted: float = 0.7, sample_rows: int = 6000) -> DataFrame:
    """The quality of every document by a model of preferences, learned from the labelled
    documents that are not held out. A score of ``accepted`` is that of a document at the
    cut between the share of them labelled bad and the rest; texts without a word get 0."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    labels = table(spark, location, "labels").where(~held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("grade"))
    sizes = {r.grade: r["count"] for r in labels.groupBy("grade").count().collect()}
    # Labels are chosen before the texts are joined: few enough to broadcast.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for grade, n in sizes.items():
        chosen = chosen | ((F.col("grade") == grade) & (draw < min(1.0, sample_rows / len(sizes) / n)))
    model = train_preference_model(docs.join(F.broadcast(labels.where(chosen)), "doc_id"), sample_rows=sample_rows)
    scored = written(score_by_preference(docs, model).select("doc_id", "preference"), "preferences")
    bad = sum(n for grade, n in sizes.items() if grade < 1) / max(1, sum(sizes.values()))
    cut = quantile_cut(scored.join(labels, "doc_id", "left_semi"), bad)
    odds = F.exp(F.col("preference") - F.lit(cut)) * (accepted / (1 - accepted))
    score = F.coalesce(1 - 1 / (1 + odds), F.lit(0.0))
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= accepted).cast("int").alias("predicted"), "preference"
    )


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every usable embedding on the 32 whitened directions of largest variance, a row each."""
    vectors = table(spark, location, "embeddings").select("vec_id", "embedding")
    found = whiten(vectors)
    if found is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    each = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, found.explained)), "place").alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What each of five filters removes per source, in every order of applying them."""
    return audit_filters(table(spark, location, "documents"), table(spark, location, "labels"))

"""Prepares the documents of a location for training a language model.

Documents without a recognisable language go, one document of each near-duplicate
group stays, documents with benchmark passages go, personal data is replaced, and
the rest is packed into training sequences. Every stage but the last returns the
columns of ``documents``; each stage's result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import find_benchmark_passages
from tillsight.llm.jobs import language_model, surrogate_key, table, tokenizer_file
from tillsight.llm.language import UNDETERMINED, identify_language
from tillsight.llm.packing import pack_documents
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.surrogates import replace_personal_data
from tillsight.sources.locations import written


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number of its own for every row, since ids may be missing or
    repeated, and the name of that column, which no other has."""
    name = "row" + "_" * max((len(c) for c in docs.columns), default=0)
    return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` is left as it was. Texts without a
    letter go. An ambiguous one stays: it has a language, only which is in doubt. With
    no labelled document to learn from, every text with a letter stays."""
    model = language_model(spark, location)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, of several the
    first. Rows without an id come last."""
    rows, number = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(number).alias("row"))
    groups = near_duplicates(rows.select(key.alias("key"), "text"), id_col="key", shingle=4, radius=4)
    others = groups.where("key.row <> component_id.row").select(F.col("key.row").alias(number))
    return rows.join(written(others, "duplicates"), number, "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that share no passage with a benchmark item, each row judged by itself."""
    rows, number = numbered(docs)
    found = find_benchmark_passages(rows, table(spark, location, "benchmark"), id_col=number).where("n_hit > 0")
    return rows.join(written(found.select(number), "contaminated"), number, "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and its new length."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The packed sequences of the documents that pass every stage."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)

"""Training corpus from raw documents: filter, deduplicate and pack.

``run`` applies the stages in turn; each reads what the one before wrote.  A stage takes
the session, the documents and the folder of tables (for labels and training text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.llm.language import keep_identified
from encore.llm.packing import pack_documents
from encore.llm.passages import remove_repeats
from encore.llm.queries import language_profiles, toxicity_model
from encore.llm.simhash import keep_one_of_each
from encore.llm.toxicity import keep_harmless
from encore.llm.vocab import tokenizer_path
from encore.session import run_folder
from encore.sources.tables import load_table, materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the labelled documents teach."""
    return keep_identified(docs, language_profiles(spark, sf_dir))


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return keep_harmless(docs, toxicity_model(spark, sf_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", harmless),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the documents in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs

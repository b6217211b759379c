"""Jobs of the training-data operators over a folder of tables.

Each reads whole tables, runs one operator and derives the columns of its report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from encore.llm.chat import conversation_digests, format_conversations
from encore.llm.curves import nearest_neighbours
from encore.llm.language import identify_language, train_profiles
from encore.llm.line_quality import learn_quality, score_quality
from encore.llm.packing import pack_documents
from encore.llm.passages import repeated_passages
from encore.llm.simhash import simhash_groups
from encore.llm.source_audit import audit_sources
from encore.llm.token_counts import count_tokens
from encore.llm.toxicity import learn_toxicity, score_toxicity
from encore.llm.vector_groups import vector_groups
from encore.llm.vocab import tokenizer_path
from encore.llm.whitening import whiten
from encore.llm.word_codec import decode_ids, encode_texts
from encore.sources.tables import load_table


def _fold(folds: int) -> Column:
    """Reproducible fold of a document, from 0 to ``folds`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_profiles(spark: SparkSession, tables_dir: str) -> dict[str, list[int]]:
    """Profiles learned from labelled documents outside the held-out fold 0 of 5."""
    docs = load_table(spark, tables_dir, "documents")
    return train_profiles(docs.where(_fold(5) != 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and whether it was held out of training."""
    docs = load_table(spark, tables_dir, "documents")
    found = identify_language(docs, language_profiles(spark, tables_dir))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str):
    """Model learned from labelled documents outside the held-out fold 2 of 4."""
    labels = load_table(spark, tables_dir, "labels")
    return learn_toxicity(load_table(spark, tables_dir, "documents"), labels.where(_fold(4) != 2))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of training."""
    scored = score_toxicity(load_table(spark, tables_dir, "documents"),
                            toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(load_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(load_table(spark, tables_dir, "documents"),
                          tokenizer_path("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(load_table(spark, tables_dir, "documents"),
                        tokenizer_path("word_bpe_49k.json"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a passage that repeats across documents."""
    return repeated_passages(load_table(spark, tables_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, with digests read back from the result."""
    return conversation_digests(format_conversations(conversations))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return nearest_neighbours(load_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_groups(load_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_path("word_bpe_49k.json")
    decoded = decode_ids(encode_texts(load_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it was held out of training."""
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs, learn_quality(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return audit_sources(load_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened coordinates, one row a component."""
    found = whiten(load_table(spark, tables_dir, "embeddings"))
    return (found.select("*", F.posexplode("whitened").alias("place", "coordinate"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n",
                    F.col("deviation").cast("long").alias("deviation"),
                    F.col("coordinate").alias("whitened"), F.get("explained", F.col("place")).alias("explained"),
                    "identity_error"))

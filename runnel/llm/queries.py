"""The corpus operators applied to the tables of a folder; each query returns one digest row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import (decontamination, exact_copies, licenses, packing, personal_data, projections, repeats, scoring,
                        simhash, token_codes, toxicity)
from runnel.sources.tables import read_table

SEQUENCE_LENGTH = 1024


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in 1024-token training sequences."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
                                    SEQUENCE_LENGTH, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_code_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum as read back from directly addressable token files."""
    segments = token_codes.write_token_segments(read_table(spark, folder, "documents"),
                                                tokenizer("word_bpe_49k.json"), end_id=1)
    return token_codes.read_documents(segments).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what repeated passages take of it, and a digest of the bytes that stay."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence statements: how many, where, and of which licences."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled ids."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_on_sample(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("predicted").cast("int").alias("predicted"))


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies of its label and the group they form."""
    return projections.near_embeddings(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_on_sample(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under models learned from nine tenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return scoring.score_texts(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and which of them is kept."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return exact_copies.mark_exact_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), ["text_sha256"])

"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes ``(spark, docs, sf_dir)``.  All but the last return the columns of
``docs``; ``sf_dir`` holds the tables that a stage reads beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import decontamination, packing, personal_data, simhash, toxicity
from runnel.llm.common import written
from runnel.llm.queries import SEQUENCE_LENGTH, tokenizer
from runnel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; a null text isn't toxic."""
    model = toxicity.fit_on_sample(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs.withColumn("kept", F.struct(*docs.columns)).select("kept", "text"), model)
    return scored.where("predicted = 0").select("kept.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group.

    Every row has a number of its own here, so null and repeated ids are told
    apart.  The rows that stay are joined by sorting at every size: their
    number grows with the input.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=4, radius=4)
    kept = written(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")), "kept")
    return rows.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact_personal_data(docs, personal_data.fit_on_sample(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), SEQUENCE_LENGTH, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

"""From raw documents to training sequences: filter, clean and pack a collection.

Each stage takes the session, the documents that the stage before it left, and the
folder of the tables, and returns documents with the same columns; the last one returns
the packed sequences. Between stages the documents are written as Parquet to the shared
work folder, so a lost executor costs one stage at most.

All stages read whole texts of any length and leave other columns as they are. A null or
empty text is clean, like nothing else and free of leaks, so its row stays, and is packed as its end
mark alone. Every stage turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.llm.decontamination import benchmark_hits
from shelfmetrics.llm.near_duplicates import near_duplicate_groups
from shelfmetrics.llm.packing import pack_documents
from shelfmetrics.llm.personal_data import mask_personal_data
from shelfmetrics.llm.queries import END_ID, SEQUENCE_LENGTH, tokenizer_path
from shelfmetrics.llm.toxicity import toxicity, train_toxicity
from shelfmetrics.session import materialize
from shelfmetrics.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; without labels of both kinds all stay."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity("text", model)["score"] < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of any benchmark item; a shorter item is one window."""
    hits = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of limited length."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

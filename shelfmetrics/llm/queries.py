"""Named queries over the text tables: each applies one operator to its whole table.

Every function takes a session and the folder of the tables. The operators
themselves return texts, spans and files; the queries reduce those to short
columns (counts, digests, flags) that are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.llm.decontamination import contamination
from shelfmetrics.llm.language_id import identify_language, train_language_id
from shelfmetrics.llm.near_duplicates import near_duplicate_groups
from shelfmetrics.llm.packing import pack_documents
from shelfmetrics.llm.personal_data import KINDS, find_personal_data
from shelfmetrics.llm.quality_model import score_quality
from shelfmetrics.llm.repeated_passages import remove_repeated_passages
from shelfmetrics.llm.token_files import token_digests, write_token_files
from shelfmetrics.llm.toxicity import score_toxicity, train_toxicity
from shelfmetrics.llm.vector_search import nearest_vectors
from shelfmetrics.llm.web_archives import read_archives, write_archives
from shelfmetrics.llm.whitening import whiten_embeddings
from shelfmetrics.session import work_dir
from shelfmetrics.sources.tables import read_table

END_ID = 2
SEQUENCE_LENGTH = 1024


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50-word passages of earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen one fifth of the labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    held_out, predicted = _fold(F.col("doc_id"), 5) == 0, (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of personal data items in each document, with their places."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.transform(of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = KINDS[:4]
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(KINDS).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items, and of which."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen one quarter of them."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    found = identify_language(documents, train_language_id(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and whether to keep it."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return score_quality(read_table(spark, folder, "documents"), trusted).drop("spelling", "spelling_threshold")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document's tokens as read back."""
    path = work_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID, SEQUENCE_LENGTH)
    return token_digests(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 1,024."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and report each page's record as read back."""
    root = work_dir(spark, "page_archives")
    write_archives(read_table(spark, folder, "pages"), f"{root}/archives")
    found = read_archives(spark, f"{root}/archives", f"{root}/gaps", payloads=False)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"(-?\d+)>$", 1).cast("bigint")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every vector, with unit variance over the distinct vectors."""
    return whiten_embeddings(read_table(spark, folder, "embeddings"), count=4, scale=256).withColumn("deviation", F.col("deviation").try_cast("bigint"))

"""Runnable jobs on a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.clustering import clustered, integer_vectors
from tripflow.llm.decontamination import contaminated
from tripflow.llm.frames import read_table
from tripflow.llm.infilling import infilling_examples, original_text
from tripflow.llm.licences import licences
from tripflow.llm.mixing import mixed_words
from tripflow.llm.odd_sketches import near_copies
from tripflow.llm.sharding import shard_slots
from tripflow.llm.similarity import near_duplicates
from tripflow.llm.token_ids import read_token_ids, write_token_ids
from tripflow.llm.tokens import token_count
from tripflow.llm.toxicity import THRESHOLD, toxicity, train
from tripflow.session import new_run_folder

SHARDS = 24
TOKEN_LIMIT = 1024
END_ID = 2


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of
    the quarter of documents marked as held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = read_table(spark, folder, "documents").select(
        "doc_id", size.alias("n_bytes"), token_count(vocabulary())("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids, read them back, and describe them."""
    path = new_run_folder(spark, "token-ids")
    write_token_ids(read_table(spark, folder, "documents"), path, vocabulary(), END_ID)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes."""
    placed = shard_slots(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licences(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix by source weights takes of every document."""
    return mixed_words(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-component embedding with its cluster of eight."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), components=64)
    return clustered(vectors, components=64, clusters=8, rounds=10, seed=3)


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, described by digests of
    the example and of the text rebuilt from it."""
    examples = infilling_examples(read_table(spark, folder, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies by two-word shingles."""
    return near_copies(read_table(spark, folder, "documents"))

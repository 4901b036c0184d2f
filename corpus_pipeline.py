"""The corpus pipeline: from raw documents to shards of a clean, mixed corpus.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last adds the shard. ``run`` writes each
stage's documents to the cluster's shared folder and reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.decontamination import decontaminated
from tripflow.llm.frames import read_table, stored
from tripflow.llm.mixing import mixed_documents
from tripflow.llm.sharding import shard_documents
from tripflow.llm.similarity import without_near_duplicates
from tripflow.llm.toxicity import train, without_toxic

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fit on ``labels`` does not find toxic."""
    return without_toxic(docs, train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs

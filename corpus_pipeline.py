"""From raw documents to training shards.

Low-quality, repeated and contaminated documents go; the rest is mixed to
target weights and dealt into shards. Each stage reads what the one before has
written, so a lost executor costs one stage's tasks at most.

    run(spark, "/data/corpus")    # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.llm import decontamination, mixing, near_dedup, quality_rules, sharding
from shopsignals.llm.storage import staged


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that domains, languages and sources get their target weights."""
    return mixing.mix_sources(docs).drop("epoch")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards of equal size (adds ``shard`` and ``slot``)."""
    return sharding.shard_rows(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Each corpus operator applied to the tables in a folder.

``folder`` holds ``documents``, ``benchmark`` and ``pages`` as
``<table>.parquet``. Every function covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsignals.llm import (
    alignment,
    collocations,
    decontamination,
    language,
    mixing,
    near_dedup,
    packing,
    passages,
    quality_rules,
    sharding,
    substrings,
    surrogates,
    web_archive,
)
from shopsignals.plans.settings import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat strings of earlier ones."""
    return substrings.repeated_substrings(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of each document that nearly repeat in earlier ones."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    return decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of each document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document."""
    return sharding.document_shards(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe each from the archive."""
    archive = scratch_folder(spark, "web-archive")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    return web_archive.archived_pages(spark, archive)


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with stand-ins for personal data and secrets.

    The secret key comes from the Spark conf ``shopsignals.surrogate_key`` or the
    environment variable ``SHOPSIGNALS_SURROGATE_KEY``; there is no default.
    """
    key = spark.conf.get("shopsignals.surrogate_key", None) or os.environ["SHOPSIGNALS_SURROGATE_KEY"]
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language.document_languages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for the training mix, by epoch."""
    return mixing.source_mix(_table(spark, folder, "documents"))


def _tokenizer(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document."""
    documents = _table(spark, folder, "documents")
    return alignment.align_tokens(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), with_ids=False)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))

"""From raw documents to training shards: five stages, each written before the next reads it.

Every stage takes an empty table and gives one. Null and empty texts are too short for the first stage, so no
later stage meets them; a null source is a source of its own. Of repeated rows and of texts that differ little, those
with the least id stay. Mixing may take a document several times or not at all; each copy is a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from variantgraph.llm import contamination, line_frequency, mixing, simhash, virtual_slots
from variantgraph.session import scratch_path

SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents; remove boilerplate lines from the others."""
    return line_frequency.clean_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards of near equal bytes."""
    return virtual_slots.shard_documents(docs, SHARDS, folder=virtual_slots.map_folder(spark, sf_dir, "pipeline"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators applied to whole tables, with production parameters.

Each function takes a session and the folder of the tables and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantgraph.llm import (
    contamination,
    lexical_search,
    line_frequency,
    main_text,
    mixing,
    pieces,
    repeated_passages,
    simhash,
    source_divergence,
    suffix_tree,
    toxicity,
    virtual_slots,
)
from variantgraph.llm.text import id_remainder
from variantgraph.session import short_lived

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("key")


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged by their length, repetition and how much of them is boilerplate of their source."""
    judged = line_frequency.judge_documents(_table(spark, data_dir, "documents"))
    return judged.withColumn("n_common_lines", F.greatest(F.size("common"), F.lit(0))).drop("common", "key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, allowing for edits to one character in twenty."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return contamination.benchmark_matches(docs, benchmark).drop("key")


def virtual_slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    folder = virtual_slots.map_folder(spark, data_dir, "documents")
    placed = virtual_slots.shard_positions(_table(spark, data_dir, "documents"), SHARDS, folder=folder)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every passage of 400 bytes that occurs twice is removed."""
    found = repeated_passages.remove_repeated(_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of a third of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every text by a suffix tree and by its single words, learnt from six sevenths of them."""
    docs, training = _table(spark, data_dir, "documents"), id_remainder("doc_id", 7) != 2
    with short_lived(spark, "word-counts") as write:
        tree = suffix_tree.learn(docs.where(training), write(suffix_tree.word_counts(docs.where(training)), "counts"))
    return suffix_tree.score_texts(docs, tree).withColumn("held_out", id_remainder("doc_id", 7) == 2)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces each document has, with digests of their ids and of the text they decode to."""
    return pieces.encoding_digests(_table(spark, data_dir, "documents"), pieces.model_path())


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ from one another, and by which terms each stands out."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))

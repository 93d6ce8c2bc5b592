"""Corpus jobs over a folder of tables, each returning a digest of its operator's result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.llm.language_model import text_log_probabilities
from matchwright.llm.line_dedup import dedup_lines
from matchwright.llm.mixing import mix_sources
from matchwright.llm.near_dup import near_duplicates
from matchwright.llm.packing import packed_documents
from matchwright.llm.pii import surrogate_texts as with_surrogates
from matchwright.llm.quality_model import fit_quality_model, labelled_texts, score_quality
from matchwright.llm.quality_rules import quality_rules
from matchwright.llm.sharding import shard_by_bytes
from matchwright.llm.token_counts import token_counts
from matchwright.session import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it stands for its group."""
    return near_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix with weights 5, 2, 1 takes from every document."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "shard")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, for shards of equal bytes."""
    placed = shard_by_bytes(_documents(spark, folder).select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _fold(folds: int) -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model of the labelled ones, a third of them held out."""
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit_quality_model(labelled_texts(docs, labels)))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    return text_log_probabilities(_documents(spark, folder).withColumn("outside", _fold(10) == 0), "outside")


def surrogate_texts(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return with_surrogates(_documents(spark, folder).select("doc_id", "text"), key)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every tokenised document."""
    packed = packed_documents(_documents(spark, folder))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = quality_rules(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "lost_share")


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occurred before in the corpus."""
    return dedup_lines(_documents(spark, folder)).select("doc_id", "text", "n_lines", "n_removed")


def text_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counted = token_counts(_documents(spark, folder))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

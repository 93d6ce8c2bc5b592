"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written as
Parquet and read again before the next one starts.  All but the last return the
columns of ``documents``.  Ids may repeat or be missing, so stages that join
their result back to the documents number the rows first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchwright.llm.line_dedup import dedup_lines
from matchwright.llm.mixing import mix_sources
from matchwright.llm.near_dup import near_duplicates
from matchwright.llm.packing import packed_documents
from matchwright.llm.quality_rules import quality_rules
from matchwright.llm.storage import written
from matchwright.session import table_path

ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, written so that the numbers stay fixed."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents", compression="zstd")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    judged = quality_rules(docs).where("kept")
    return judged.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that occurred before in the corpus."""
    return dedup_lines(numbered(docs), row=ROW).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id; documents without a group all stay.

    Rows without words are in no group; of those that share an id one stays.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), "n_shingles", "component_id").join(rows.select(ROW, "doc_id"), ROW)
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = groups.groupBy(by_id, F.when(by_id, F.col("doc_id")).otherwise(F.col("component_id"))).agg(first[ROW].alias(ROW)).select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, counted in whole documents."""
    rows = numbered(docs)
    taken = mix_sources(rows, row=ROW).select(F.col("row").alias(ROW), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("times"))
    return (rows.join(taken.where("times > 0"), ROW)
            .withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", clean_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the stage before it kept, as a written table,
and the folder of all tables. All but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.jaccard_join import similar_groups
from workforce.llm.language_id import identify, train_on_documents
from workforce.llm.packing import pack_digests
from workforce.llm.quality_rules import judge_quality
from workforce.llm.storage import stored
from workforce.llm.substring_dedup import remove_repeats


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or are outliers of their language and source.

    NULL and empty texts fail the rules; documents without an id can't be told apart and go.
    """
    return docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, those without any letter included."""
    known = identify(docs, train_on_documents(docs)).where("accepted").select("doc_id")
    return docs.join(known, "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows that repeat an id are one document, of which the least row stays.
    """
    first = similar_groups(docs, percent, words).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(docs.columns)).alias("row"))
    return rows.select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in several places out of the texts; texts without anything else go.

    ``n_chars`` is counted anew; all other columns stay as they are. Every id is expected once.
    """
    cut = remove_repeats(docs, whole_characters=True).where("length(kept) > 0")
    cut = cut.select("doc_id", F.col("kept").cast("string").alias("text"))
    kept = docs.drop("text", "n_chars").join(cut, "doc_id")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_digests(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

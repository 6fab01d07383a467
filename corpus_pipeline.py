"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, base) and returns what the next one gets as ``docs``.
``base`` is the folder with the tables ``documents``, ``labels`` and ``benchmark``.
All stages but the last return documents with the columns that they had, whatever
their names. Ids may be null or repeated: stages keep and drop rows, not ids. Null texts
have no words, so the quality rules drop them; the later stages keep any that they are
given. An empty table stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import byte_bpe
from changeflow.llm.decontamination import clean_documents
from changeflow.llm.line_dedup import without_repeated_lines
from changeflow.llm.line_quality import good_documents
from changeflow.llm.near_copies import near_copies
from changeflow.llm.rows import numbered, unpacked
from changeflow.session import materialize


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Rejected documents go. The line labeller learns from all labelled documents of the tables."""
    labelled = _table(spark, base, "documents")
    return good_documents(docs, _table(spark, base, "labels"), labelled)


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Later copies of repeated passages go, and documents that held nothing else."""
    left = without_repeated_lines(docs)
    emptied = (F.size("deleted_lines") > 0) & ~F.col("text").rlike(r"\S")
    return left.where(~F.coalesce(emptied, F.lit(False))).select(*unpacked(docs.columns, text=F.col("text")))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of rows linked by similarity, the first one stays, whatever their ids."""
    rows = numbered(docs, "near_duplicates")
    found = near_copies(rows.select(F.col("number").alias("doc_id"), "row.text"))
    later = found.where("component_id < doc_id").select(F.col("doc_id").alias("number"))
    return rows.join(later, "number", "left_anti").select(*unpacked(docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return clean_documents(docs, _table(spark, base, "benchmark"))


def tokenisation(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, packed, and their number."""
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", byte_bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to ``documents``, each written before the next one reads it."""
    docs = _table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), "corpus_pipeline", name.replace(" ", "_"))
    return docs

"""The corpus operators applied to the tables of a folder.

Each function takes (spark, base), ``base`` being a folder with ``documents.parquet``,
``pages.parquet`` and so on, and covers the whole table.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import add_once
from changeflow.llm import byte_bpe
from changeflow.llm.collocations import collocations as top_collocations
from changeflow.llm.decontamination import leak_report
from changeflow.llm.fingerprints import fingerprint_components
from changeflow.llm.licences import find_licences, known_licences
from changeflow.llm.line_dedup import delete_repeated_lines
from changeflow.llm.line_quality import quality_report
from changeflow.llm.manifest import manifest, root_from, row_digest, siblings
from changeflow.llm.near_copies import near_copies as near_copy_components
from changeflow.llm.secret_scan import secret_report
from changeflow.llm.shards import shard_documents
from changeflow.llm.warc import archive_report

SHARDS = 40


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def secret_scan(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return secret_report(_table(spark, base, "documents"))


def licence_scan(spark: SparkSession, base: str) -> DataFrame:
    """Documents, or lines of them, that are known licence texts."""
    return find_licences(_table(spark, base, "documents"), known_licences(spark))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_report(_table(spark, base, "documents"), _table(spark, base, "labels"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    return delete_repeated_lines(_table(spark, base, "documents")).select("doc_id", "deleted_lines", "text")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in one of 40 shards of near equal size."""
    return shard_documents(_table(spark, base, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    found = near_copy_components(_table(spark, base, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leak_report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Pages written to web archives and read back."""
    return archive_report(_table(spark, base, "pages"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    # Two chained Python functions would run as one and encode every text twice.
    docs = add_once(docs, {"ids": byte_bpe.encode(F.col("text"))})
    return docs.withColumn("decoded", byte_bpe.decode(F.col("ids"))).select(
        "doc_id",
        byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def data_manifest(spark: SparkSession, base: str) -> DataFrame:
    """A manifest of all documents, checked against a delivery in which every third text lost its capitals.

    Returns each document's leaf, its roots, a digest of its proof, the root that the
    delivered row leads to, and whether that is the manifest's.
    """
    text = F.col("text")
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    delivered = F.when(changed, row_digest(*fields, lowered)).otherwise(row_digest(*fields, text))
    listed = manifest(_table(spark, base, "documents"), others={"delivered": delivered})
    return listed.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
        root_from(F.col("delivered"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def near_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose fingerprints differ in at most three bits."""
    return fingerprint_components(_table(spark, base, "documents"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return top_collocations(_table(spark, base, "documents"))

"""The results collection: documents appended by the views, read by reports.

A document is one JSON object; stored rows are ``_id`` (24 hex digits, the
first 8 the creation time in seconds, as document ids are) and ``doc`` (the
whole document as JSON text). In production the collection is a MongoDB
collection read and written with the ``mongodb`` Spark connector; the local
form is Parquet, one folder per writer query and batch number, so that a
retried batch replaces its own folder and never appends twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("doc", T.StringType())])


def object_id(seconds: Column, *parts: Column) -> Column:
    """A 24-hex document id: creation seconds, then a hash of ``parts``."""
    ts = F.lpad(F.lower(F.hex(seconds.cast("bigint"))), 8, "0")
    tail = F.lpad(F.lower(F.hex(F.xxhash64(*parts))), 16, "0")
    return F.concat(ts, tail)


#: The fields that the views write.
_FIELDS = "query string, epoch long, genero string, usuario string, artista string, plays long, total_duration long, position long"


def as_fields(docs: DataFrame) -> DataFrame:
    """Documents with fields of their own instead of one JSON text; absent fields are null."""
    return docs.select("_id", F.from_json("doc", _FIELDS).alias("d")).select("_id", "d.*")


def as_text(docs: DataFrame) -> DataFrame:
    """Documents with fields of their own as ``_id`` and ``doc``; null fields are left out."""
    return docs.select(F.col("_id").cast("string").alias("_id"), F.to_json(F.struct("*")).alias("doc"))


@dataclass
class CollectionStore:
    """Where documents live: ``fmt="parquet"`` at ``path``, or ``fmt="mongodb"``
    with connector ``options`` (``connection.uri``, ``database``, ``collection``)."""

    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write_batch(self, docs: DataFrame, query: str, epoch: int) -> None:
        """Writes one batch's documents (``_id``, ``doc``) of writer ``query``.

        Idempotent per (query, epoch): the local store overwrites that batch's
        folder; MongoDB replaces documents by ``_id``.
        """
        if self.fmt == "mongodb":
            (
                as_fields(docs).write.format("mongodb")
                .mode("append")
                .options(**self.options)
                .option("operationType", "replace")
                .option("idFieldList", "_id")
                .save()
            )
            return
        tagged = docs.withColumns({"query": F.lit(query), "epoch": F.lit(epoch).cast("bigint")})
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("query", "epoch")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Every document, with no filter, projection, sort or limit."""
        if self.fmt == "mongodb":
            return as_text(spark.read.format("mongodb").options(**self.options).load())
        return spark.read.schema(DOC_SCHEMA).parquet(self.path).select("_id", "doc")

    def read_stream(self, spark: SparkSession, options: Mapping[str, str] | None = None) -> DataFrame:
        """Documents as they are written; each file is read once."""
        if self.fmt == "mongodb":
            return as_text(spark.readStream.format("mongodb").options(**self.options).load())
        return (
            spark.readStream.schema(DOC_SCHEMA)
            .options(**(options or {}))
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
            .select("_id", "doc")
        )


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Reads a collection (or an export of one with ``_id`` and ``doc`` columns)."""
    return CollectionStore(path, fmt, options or {}).read(spark)

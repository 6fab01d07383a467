"""Plans over the results collection: scan, latest values, duplicates, the poll job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import collection as coll
from changeflow.plans.common import table_path
from changeflow.session import run_dir
from changeflow.sources.collection import CollectionStore, read_collection
from changeflow.streaming.views import run_to_end


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_collection(spark, table_path(base, "analytics"))


def collection_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every document typed into one table of all shapes and naming styles."""
    return coll.typed_documents(_docs(spark, base))


def collection_latest_values(spark: SparkSession, base: str) -> DataFrame:
    """The latest value of every group in the results history."""
    return coll.latest_values(_docs(spark, base))


def collection_duplicate_docs(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat another document's content."""
    return coll.duplicate_documents(_docs(spark, base))


def watch_collection(
    spark: SparkSession,
    store: CollectionStore,
    out: str,
    checkpoint: str,
    every: str | None = "10 seconds",
):
    """Shows each new document as a line of text, polling every ``every``.

    The file source remembers which files it has read (in the checkpoint), so
    each poll shows only documents written since the last one, and a missed
    poll is not made up: the next poll shows everything new. ``every=None``
    runs one pass over what exists now and stops.
    """
    lines = coll.render_lines(store.read_stream(spark))
    writer = (
        lines.select("line").writeStream.format("text").option("checkpointLocation", checkpoint).option("path", out)
    )
    if every is None:
        return run_to_end(writer)
    return writer.trigger(processingTime=every).start()


def collection_print_job(spark: SparkSession, base: str) -> DataFrame:
    """One pass of the scheduled reader over the collection; returns the lines written."""
    work = run_dir(spark, "collection_print_job")
    store = CollectionStore(table_path(base, "analytics"))
    watch_collection(spark, store, f"{work}/lines", f"{work}/checkpoint", every=None)
    lines = spark.read.text(f"{work}/lines").withColumnRenamed("value", "line")
    oid = F.try_variant_get(F.try_parse_json("line"), "$._id.$oid", "string")
    return lines.select(oid.alias("_id"), "line")


def _int(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(doc, '{path}') AS BIGINT) END"
    )


_TYPED = f"""SELECT _id, json_extract_string(doc, '$.query') AS query, {_int('$.epoch')} AS epoch,
       json_extract_string(doc, '$.genero') AS genero, json_extract_string(doc, '$.usuario') AS usuario,
       json_extract_string(doc, '$.artista') AS artista,
       COALESCE({_int('$.plays')}, {_int('$.count')}) AS plays,
       COALESCE({_int('$.total_duration')}, {_int('$."sum(duracao)"')}) AS total_duration"""

COLLECTION_SCAN_SQL = f"{_TYPED}\nFROM analytics"

COLLECTION_LATEST_VALUES_SQL = f"""WITH t AS (
  {_TYPED},
    CASE WHEN json_extract(doc, '$.genero') IS NOT NULL THEN 'genre'
         WHEN json_extract(doc, '$.usuario') IS NOT NULL THEN 'user'
         WHEN json_extract(doc, '$.artista') IS NOT NULL THEN 'artist' END AS shape
  FROM analytics
), g AS (
  SELECT *, CASE shape WHEN 'genre' THEN genero WHEN 'user' THEN usuario ELSE artista END AS group_value,
         CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) AS created
  FROM t WHERE shape IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY shape, group_value ORDER BY created DESC, _id DESC) AS rn FROM g
)
SELECT shape, group_value, CASE WHEN shape <> 'user' THEN plays END AS plays,
       CASE WHEN shape = 'user' THEN total_duration END AS total_duration, _id
FROM r WHERE rn = 1"""


def document_dump(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the collection as one line of JSON text (one pass, no polling)."""
    return coll.render_lines(_docs(spark, base))


def collection_poll(spark: SparkSession, base: str) -> DataFrame:
    """The reader in polling mode: a 10-second trigger over the collection, run
    until the documents present now are shown, then stopped."""
    work = run_dir(spark, "collection_poll")
    store = CollectionStore(table_path(base, "analytics"))
    query = watch_collection(spark, store, f"{work}/lines", f"{work}/checkpoint", every="10 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    lines = spark.read.text(f"{work}/lines").withColumnRenamed("value", "line")
    oid = F.try_variant_get(F.try_parse_json("line"), "$._id.$oid", "string")
    return lines.select(oid.alias("_id"), "line")

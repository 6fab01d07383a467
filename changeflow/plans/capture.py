"""Batch plans of table capture: from table versions to change events and log records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.operators import capture as cap
from changeflow.plans.common import full_log, music_log, table
from changeflow.schemas import LOG_COLUMNS, MUSIC_TOPIC, ROW_FIELDS, TOPIC_PREFIX, VALUE_FIELDS
from changeflow.session import run_dir
from changeflow.sources.log import publish_log, read_change_log


def table_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the table as a snapshot event (``op='r'``)."""
    return cap.snapshot_events(table(spark, base, "music", ROW_FIELDS))


def change_capture(spark: SparkSession, base: str) -> DataFrame:
    """Net changes from the earlier export to the current table."""
    old = table(spark, base, "music_before", ROW_FIELDS)
    new = table(spark, base, "music", ROW_FIELDS)
    return cap.capture_changes(old, new)


def delete_tombstones(spark: SparkSession, base: str) -> DataFrame:
    """Net changes, each delete followed by its tombstone."""
    changes = cap.with_tombstones(change_capture(spark, base))
    return changes.select("id", "seq", "op", "value_is_null")


def envelope_encode(spark: SparkSession, base: str) -> DataFrame:
    """Table rows as snapshot messages: key and value bytes."""
    events = cap.snapshot_events(table(spark, base, "music", ROW_FIELDS)).withColumns(
        {
            "value_is_null": F.lit(False),
            "db": F.lit("musicdb"),
            "schema": F.lit("public"),
            "table": F.lit("music"),
        }
    )
    return cap.encode_messages(events).select("id", "key", "value")


def table_of_record(log: DataFrame) -> DataFrame:
    """Adds ``table``: source.table of the value, else the topic's last part."""
    t = env.envelope_columns({"t": "source.table"})["t"]
    return log.withColumn("table", F.coalesce(t, F.element_at(F.split(F.col("topic"), r"\."), -1)))


def table_filter(spark: SparkSession, base: str, tables: Sequence[str] = ("music",)) -> DataFrame:
    """Records of the listed captured tables, all seven columns unchanged."""
    return cap.include_tables(table_of_record(full_log(spark, base)), tables).select(*LOG_COLUMNS)


def topic_route(spark: SparkSession, base: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Each record's own topic next to the topic its source schema and table route to."""
    log = env.with_envelope(full_log(spark, base), {"schema": "source.schema", "table": "source.table"})
    routed = cap.route_topics(
        log.where(F.col("schema").isNotNull() & F.col("table").isNotNull()), prefix, out="routed"
    )
    return routed.select("topic", "partition", "offset", "routed")


def change_log_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the music topic, first to last offset of each partition."""
    return music_log(spark, base).orderBy("partition", "offset")


def _publish(spark: SparkSession, base: str, partitions: int, job: str) -> DataFrame:
    before = table(spark, base, "music_before", ROW_FIELDS)
    after = table(spark, base, "music", ROW_FIELDS)
    events = cap.capture_messages(before, after)
    events = cap.include_tables(cap.route_topics(events), ("music",))
    # positions are assigned on the narrow events; encoding is a projection after it
    positioned = cap.encode_messages(cap.assign_log_positions(events, partitions))
    target = f"{run_dir(spark, job)}/log"
    publish_log(cap.log_records(positioned), target)
    return read_change_log(spark, target, MUSIC_TOPIC)


def change_log_publish(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Publishes the capture to a log table and reads back each message's position."""
    written = _publish(spark, base, partitions, "change_log_publish")
    decoded = cap.decode_log(written)
    return decoded.select("topic", "partition", "offset", "id", "op")


def table_capture_job(spark: SparkSession, base: str, partitions: int = 8) -> DataFrame:
    """Captures the table into the change topic and decodes what was written."""
    written = _publish(spark, base, partitions, "table_capture_job")
    decoded = cap.decode_log(written)
    return decoded.select("topic", "id", "op", *VALUE_FIELDS, "value_is_null")


TABLE_SNAPSHOT_SQL = "SELECT 'r' AS op, id, usuario, nome, artista, duracao, genero FROM music"

CHANGE_CAPTURE_SQL = """SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       COALESCE(n.id, o.id) AS id, n.usuario, n.nome, n.artista, n.duracao, n.genero
FROM music_before o FULL OUTER JOIN music n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.usuario IS DISTINCT FROM n.usuario OR o.nome IS DISTINCT FROM n.nome
   OR o.artista IS DISTINCT FROM n.artista OR o.duracao IS DISTINCT FROM n.duracao
   OR o.genero IS DISTINCT FROM n.genero"""

DELETE_TOMBSTONES_SQL = f"""WITH c AS ({CHANGE_CAPTURE_SQL})
SELECT id, 0 AS seq, op, false AS value_is_null FROM c
UNION ALL
SELECT id, 1, NULL, true FROM c WHERE op = 'd'"""

_ROUTE_J = """CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END"""

TABLE_FILTER_SQL = f"""WITH m AS (
  SELECT *, {_ROUTE_J} AS j FROM change_log
), t AS (
  SELECT *, COALESCE(
      CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract_string(j, '$.payload.source.table')
           ELSE json_extract_string(j, '$.source.table') END,
      split_part(topic, '.', -1)) AS tbl
  FROM m
)
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM t WHERE tbl IN ('music')"""

TOPIC_ROUTE_SQL = f"""WITH m AS (
  SELECT *, {_ROUTE_J} AS j FROM change_log
), s AS (
  SELECT topic, partition, "offset",
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract_string(j, '$.payload.source.schema')
         ELSE json_extract_string(j, '$.source.schema') END AS sch,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract_string(j, '$.payload.source.table')
         ELSE json_extract_string(j, '$.source.table') END AS tbl
  FROM m
)
SELECT topic, partition, "offset", '{TOPIC_PREFIX}.' || sch || '.' || tbl AS routed
FROM s WHERE sch IS NOT NULL AND tbl IS NOT NULL"""

CHANGE_LOG_REPLAY_SQL = f"""SELECT * FROM change_log WHERE topic = '{MUSIC_TOPIC}' ORDER BY partition, "offset\""""

"""Plans that check and load submitted rows against the table's contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import table as tb
from changeflow.plans.common import table
from changeflow.schemas import ROW_FIELDS
from changeflow.session import materialize, run_dir


def table_conform(spark: SparkSession, base: str) -> DataFrame:
    """Every submitted row labelled with the first contract check it fails."""
    checked = tb.conform(table(spark, base, "incoming_plays"))
    return checked.select("request_id", "received_at", "id", "duracao_int", "violation")


def _append(rows: DataFrame, target: str) -> None:
    rows.select(*ROW_FIELDS).write.mode("append").parquet(target)


def serial_insert(
    spark: SparkSession, base: str, last_id: int | None = None, target: str | None = None
) -> DataFrame:
    """Numbers rows without an id above the last issued id and appends them to the table at ``target``.

    The table gets its own columns, with durations as numbers; the result has the rows
    as they were submitted. Without ``target`` they go to a new table.
    """
    music = table(spark, base, "music", ["id"])
    last = tb.max_id(music) if last_id is None else last_id
    rows = table(spark, base, "incoming_plays").where(F.col("id").isNull()).drop("id", "client")
    numbered = tb.assign_ids(rows, last).select(
        "id", "request_id", "received_at", "usuario", "nome", "artista", "duracao", "genero"
    )
    numbered = materialize(numbered, "serial_insert", "numbered")
    _append(
        numbered.withColumn("duracao", tb.duration_int(F.col("duracao"))),
        target or f"{run_dir(spark, 'serial_insert')}/table",
    )
    return numbered


def play_bulk_load_job(
    spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Checks submitted plays, numbers the accepted ones and appends them to the table at
    ``target``, and appends the rejected ones with their reason to the table at ``quarantine``.
    Without these paths, both go to new tables."""
    work = run_dir(spark, "play_bulk_load_job")
    result = tb.bulk_load(spark, table(spark, base, "incoming_plays"), table(spark, base, "music"))
    loaded = materialize(result, "play_bulk_load_job", "result")
    _append(loaded.where(F.col("reason").isNull()), target or f"{work}/table")
    loaded.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine or f"{work}/quarantine")
    return loaded.select("request_id", "id", "usuario", "nome", "artista", "duracao", "genero", "reason")


_TRIM = r"regexp_replace(duracao, '^\s+|\s+$', '', 'g')"
_DUR_OK = f"(duracao IS NULL OR t = '' OR (regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS INTEGER) IS NOT NULL))"
_DUR_INT = "CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END"
_TOO_LONG = " OR ".join(f"COALESCE(length({f}) > 255, false)" for f in tb.TEXT_FIELDS)
_OUT_OF_RANGE = "(id IS NOT NULL AND NOT (id BETWEEN 1 AND 2147483647))"

TABLE_CONFORM_SQL = f"""WITH i AS (SELECT *, {_TRIM} AS t FROM incoming_plays),
rep AS (SELECT id, true AS rep FROM incoming_plays WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT request_id, received_at, id, {_DUR_INT} AS duracao_int,
  CASE WHEN {_OUT_OF_RANGE} THEN 'id_out_of_range'
       WHEN rep THEN 'id_repeated'
       WHEN NOT {_DUR_OK} THEN 'duration_not_int'
       WHEN {_TOO_LONG} THEN 'too_long' END AS violation
FROM i LEFT JOIN rep USING (id)"""

SERIAL_INSERT_SQL = """SELECT (SELECT MAX(id) FROM music) + ROW_NUMBER() OVER (ORDER BY received_at, request_id) AS id,
       request_id, received_at, usuario, nome, artista, duracao, genero
FROM incoming_plays WHERE id IS NULL"""

PLAY_BULK_LOAD_JOB_SQL = f"""WITH k AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY received_at, id NULLS FIRST,
    usuario NULLS FIRST, nome NULLS FIRST, artista NULLS FIRST, genero NULLS FIRST, duracao NULLS FIRST) AS rn
    FROM incoming_plays)
  WHERE rn = 1
), i AS (SELECT *, {_TRIM} AS t FROM k),
rep AS (SELECT id, true AS rep FROM k WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
c AS (
  SELECT i.*, rep.rep,
    CASE WHEN {_OUT_OF_RANGE.replace('id', 'i.id')} THEN 'id_out_of_range'
         WHEN i.id IN (SELECT id FROM music) THEN 'id_exists'
         WHEN rep.rep THEN 'id_repeated'
         WHEN NOT {_DUR_OK} THEN 'duration_not_int'
         WHEN {_TOO_LONG} THEN 'too_long' END AS reason,
    {_DUR_INT} AS dur
  FROM i LEFT JOIN rep ON i.id = rep.id
), given AS (SELECT id FROM c WHERE reason IS NULL AND id IS NOT NULL),
to_number AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY received_at, request_id) AS k FROM c WHERE reason IS NULL AND id IS NULL
), free AS (
  SELECT s AS id, ROW_NUMBER() OVER (ORDER BY s) AS k
  FROM generate_series((SELECT MAX(id) FROM music) + 1,
                       (SELECT MAX(id) FROM music) + (SELECT COUNT(*) FROM to_number) + (SELECT COUNT(*) FROM given)) AS g(s)
  WHERE s NOT IN (SELECT id FROM given)
)
SELECT request_id, id, usuario, nome, artista, dur AS duracao, genero, reason FROM c WHERE reason IS NULL AND id IS NOT NULL
UNION ALL
SELECT t.request_id, f.id, t.usuario, t.nome, t.artista, t.dur, t.genero, t.reason FROM to_number t JOIN free f USING (k)
UNION ALL
SELECT request_id, NULL, usuario, nome, artista, NULL, genero, reason FROM c WHERE reason IS NOT NULL"""

"""Published charts over the change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions import envelope as env
from changeflow.operators.charts import weekly_chart
from changeflow.plans.common import MSG_CTE, music_log, sql_env
from changeflow.session import run_dir

FIELDS = {
    "op": "op", "ms": "source.ts_ms", "lsn": "source.lsn", "id": "after.id",
    "usuario": "after.usuario", "artista": "after.artista", "nome": "after.nome",
}


def weekly_track_chart_job(spark: SparkSession, base: str, k: int = 100, target: str | None = None) -> DataFrame:
    """Publishes the weekly chart of most played tracks as a new table at ``target``.

    A play is an insert into the table, in the week of its commit, however late it reached
    the log. Redelivered inserts count once.
    """
    target = target or f"{run_dir(spark, 'weekly_track_chart_job')}/chart"
    inserts = env.with_envelope(music_log(spark, base), FIELDS).where("op = 'c' and ms is not null and lsn is not null")
    plays = inserts.select("id", "lsn", "ms", "usuario", "artista", "nome").dropDuplicates(["id", "lsn"])
    weekly_chart(plays, k).write.parquet(target)
    return spark.read.parquet(target)


WEEKLY_TRACK_CHART_JOB_SQL = f"""WITH {MSG_CTE}, p AS (
  SELECT {sql_env('op')} AS op, {sql_env('source.ts_ms', 'long')} AS ms, {sql_env('source.lsn', 'long')} AS lsn,
         {sql_env('after.id', 'int')} AS id, {sql_env('after.usuario')} AS usuario,
         {sql_env('after.artista')} AS artista, {sql_env('after.nome')} AS nome
  FROM msg
), d AS (
  SELECT DISTINCT ON (id, lsn) * FROM p WHERE op = 'c' AND ms IS NOT NULL AND lsn IS NOT NULL
), c AS (
  SELECT CAST(date_trunc('week', make_timestamp(ms * 1000)) AS DATE) AS week, artista, nome,
         COUNT(*) AS plays, COUNT(DISTINCT usuario) AS listeners
  FROM d WHERE artista IS NOT NULL AND nome IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY week ORDER BY plays DESC, listeners DESC, artista, nome) AS INT) AS position
  FROM c QUALIFY position <= 100
)
SELECT r.week, r.position, r.artista, r.nome, r.plays, r.listeners, l.position AS last_position,
       MIN(r.position) OVER w AS peak, CAST(COUNT(*) OVER w AS INT) AS weeks
FROM r LEFT JOIN r l ON l.artista = r.artista AND l.nome = r.nome AND l.week = r.week - 7
WINDOW w AS (PARTITION BY r.artista, r.nome ORDER BY r.week ROWS UNBOUNDED PRECEDING)"""

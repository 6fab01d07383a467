"""Plans that rebuild table state from the change log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import history as hist
from changeflow.operators import live_views, repair
from changeflow.operators.capture import decode_log
from changeflow.plans.common import CHANGES_CTE, music_log, table, topic_stream
from changeflow.schemas import ROW_FIELDS, VALUE_FIELDS
from changeflow.session import job_paths, materialize, run_dir
from changeflow.sources.log import publish_log
from changeflow.sources.tables import VersionedTable
from changeflow.streaming.views import many_keys_partitions, run_job

DEFAULT_AS_OF = datetime(2026, 4, 10, tzinfo=timezone.utc)


def _ms(t: datetime) -> int:
    return int(t.timestamp() * 1000)


def row_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every row, with the interval it was current."""
    changes = materialize(hist.decoded_changes(music_log(spark, base)), "row_version_history", "changes")
    return hist.version_history(changes)


def table_state_as_of(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The table as it stood at ``as_of``, by database commit time."""
    return hist.state_as_of(hist.decoded_changes(music_log(spark, base)), _ms(as_of))


def _changes(spark: SparkSession, base: str, options: Mapping[str, str] | None) -> DataFrame:
    return hist.decoded_changes(topic_stream(spark, base, options=options))


def log_table_merge_job(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: Mapping[str, str] | None = None,
    publish_every: int = 100,
) -> DataFrame:
    """Follows the source table: ``target`` holds a copy of it, as a ``VersionedTable``.

    Each micro-batch is merged into the changes kept beside it, at ``<target>.changes``. After
    every ``publish_every`` batches, and when the stream ends, the copy is replaced by a new
    version. The checkpoint records the offsets already merged, so a restart with the same
    ``target`` resumes after the last merged batch. Returns the copy once the stream has ended.
    """
    target, checkpoint = job_paths(spark, "log_table_merge_job", target, checkpoint)
    changes, copy = f"{target}.changes", VersionedTable(spark, target)

    def merge(batch: DataFrame, epoch: int) -> None:
        hist.merge_changes(batch, changes)
        if (epoch + 1) % publish_every == 0:
            copy.replace(hist.read_state(spark, changes))

    writer = _changes(spark, base, options).writeStream.foreachBatch(merge)
    run_job(writer.option("checkpointLocation", checkpoint), spark, many_keys_partitions(spark), finite)
    copy.replace(hist.read_state(spark, changes))
    return copy.read()


def log_verification_job(spark: SparkSession, base: str) -> DataFrame:
    """Replays the topic and reports table rows missing from, or extra in, the log state."""
    logged = hist.present_rows(hist.latest_changes(hist.decoded_changes(music_log(spark, base))))
    music = table(spark, base, "music", ROW_FIELDS)
    report = hist.reconcile(music, logged, ROW_FIELDS)
    return materialize(report, "log_verification_job", "report")


def log_repair_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Appends to the change log what its replay lacks to give the table again.

    The messages go to the landed log at ``target``, by default to a new folder, to be
    appended later. Before that they are read back and checked: a row that the log can't hold
    raises an error and nothing is appended. Returns the messages' id, op and values. A
    second run over the mended log returns none.
    """
    music = table(spark, base, "music", ROW_FIELDS)
    messages, state = repair.missing_messages(music_log(spark, base), music)
    left = repair.remaining_differences(state, messages, music).select("id").take(10)
    if left:
        raise ValueError(f"the log can't hold the rows with these ids, among others: {[row.id for row in left]}")
    publish_log(messages, target or f"{run_dir(spark, 'log_repair_job')}/log")
    return decode_log(messages).select("id", "op", *VALUE_FIELDS)


def live_table_views_job(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keeps the three play views true to the table while it changes, not to its events.

    An update moves a row between groups and a delete takes it out. The views at ``target``
    are up to date after every batch (``live_views.table_views`` reads them), and a restart with
    the same ``target`` goes on after the last batch.
    """
    target, checkpoint = job_paths(spark, "live_table_views_job", target, checkpoint)
    differences = live_views.row_differences(_changes(spark, base, options))
    writer = differences.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, epoch: live_views.append_differences(df, epoch, target))
    run_job(writer, spark, many_keys_partitions(spark), finite)
    return live_views.table_views(spark, target)


_LATEST = f"""{CHANGES_CTE}, l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
    FROM chg WHERE id IS NOT NULL
  ) WHERE rn = 1
), logged AS (
  SELECT id, usuario, nome, artista, duracao, genero FROM l WHERE op <> 'd'
)"""

LOG_TABLE_MERGE_JOB_SQL = f"WITH {_LATEST} SELECT * FROM logged"

LOG_REPAIR_JOB_SQL = f"""WITH {_LATEST}, wrong AS (
  SELECT m.id IS NULL AS gone, COALESCE(m.id, g.id) AS id, m.usuario, m.nome, m.artista, m.duracao, m.genero
  FROM music m FULL JOIN logged g ON m.id = g.id
  WHERE m.id IS NULL OR g.id IS NULL
     OR (m.usuario, m.nome, m.artista, m.duracao, m.genero)
        IS DISTINCT FROM (g.usuario, g.nome, g.artista, g.duracao, g.genero)
)
SELECT id, CASE WHEN gone THEN 'd' ELSE 'r' END AS op, usuario, nome, artista, duracao, genero FROM wrong
UNION ALL SELECT id, NULL, NULL, NULL, NULL, NULL, NULL FROM wrong WHERE gone"""

LIVE_TABLE_VIEWS_JOB_SQL = f"""WITH {_LATEST}
SELECT 'genre' AS view, genero AS group_value, COUNT(*) AS plays, CAST(NULL AS BIGINT) AS total_duration
FROM logged GROUP BY genero
UNION ALL SELECT 'artist', artista, COUNT(*), NULL FROM logged GROUP BY artista
UNION ALL SELECT 'user', usuario, NULL, CAST(SUM(duracao) AS BIGINT) FROM logged GROUP BY usuario"""

TABLE_STATE_AS_OF_SQL = f"""WITH {CHANGES_CTE}, l AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY lsn DESC, "offset" DESC) AS rn
    FROM chg WHERE id IS NOT NULL AND lsn IS NOT NULL AND ms <= {_ms(DEFAULT_AS_OF)}
  ) WHERE rn = 1
)
SELECT id, usuario, nome, artista, duracao, genero FROM l WHERE op <> 'd'"""

ROW_VERSION_HISTORY_SQL = f"""WITH {CHANGES_CTE}, d AS (
  SELECT DISTINCT ON (id, lsn) * FROM chg WHERE lsn IS NOT NULL AND id IS NOT NULL
), s AS (
  SELECT *, LEAD(ms) OVER w AS next_ms, LEAD(op) OVER w AS next_op,
         SUM(CASE WHEN op <> 'd' THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY lsn ROWS UNBOUNDED PRECEDING) AS version
  FROM d WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, CAST(version AS INTEGER) AS version, op, make_timestamp(ms * 1000) AS valid_from,
       make_timestamp(next_ms * 1000) AS valid_to, COALESCE(next_op = 'd', false) AS deleted,
       usuario, nome, artista, duracao, genero
FROM s WHERE op <> 'd'"""

LOG_VERIFICATION_JOB_SQL = f"""WITH {_LATEST}, signed AS (
  SELECT id, usuario, nome, artista, duracao, genero, 1 AS s FROM music
  UNION ALL SELECT id, usuario, nome, artista, duracao, genero, -1 FROM logged
), d AS (
  SELECT id, usuario, nome, artista, duracao, genero, SUM(s) AS d FROM signed
  GROUP BY id, usuario, nome, artista, duracao, genero HAVING SUM(s) <> 0
)
SELECT id, usuario, nome, artista, duracao, genero,
       CASE WHEN d > 0 THEN 'missing' ELSE 'extra' END AS status, CAST(ABS(d) AS BIGINT) AS n
FROM d"""


def log_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the table missing from the log's state, and rows of the log's state
    not in the table, with how many times more often they appear on that side."""
    logged = hist.present_rows(hist.latest_changes(hist.decoded_changes(music_log(spark, base))))
    return hist.reconcile(table(spark, base, "music", ROW_FIELDS), logged, ROW_FIELDS)


LOG_RECONCILE_SQL = LOG_VERIFICATION_JOB_SQL

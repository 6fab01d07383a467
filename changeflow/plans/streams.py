"""Streaming jobs over the change topic.

Each job reads the topic as a stream from its earliest offset, keeps its state
and progress in a checkpoint under the shared folder, and writes to a table or
the results collection. Run with ``finite=True`` (the default here) a job
processes what the topic holds now and stops; otherwise it keeps polling.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.functions.ordering import with_positions
from changeflow.functions.sketches import distinct_sketch
from changeflow.operators import collection as coll
from changeflow.operators import plays
from changeflow.operators.sessions import sessions
from changeflow.plans.common import MSG_CTE, PLAYS_CTE, music_log, sql_env, sql_int, sql_long, sql_str, topic_stream
from changeflow.plans.play_views import PLAY_STATS_FINAL_SQL
from changeflow.schemas import LOG_COLUMNS, MUSIC_TOPIC, VALUE_FIELDS
from changeflow.session import job_paths, run_dir
from changeflow.sources.collection import CollectionStore
from changeflow.sources.log import rate_limited, read_change_stream
from changeflow.sources.tables import VersionedTable, upsert_rows
from changeflow.streaming.views import (
    View,
    all_progress,
    few_keys_partitions,
    many_keys_partitions,
    print_batch,
    run_job,
    run_to_end,
    run_views,
    to_console,
)

#: Options of a stream's source; without a limit for a batch among them there is a default one.
SourceOptions = Mapping[str, str] | None

PLAY_FIELDS = ("usuario", "artista", "duracao", "genero")


# --- the three play views -----------------------------------------------------------


def play_views(stream: DataFrame, modes=("complete", "complete", "complete"), decoded: bool = False) -> list[View]:
    """The live job's three views over one stream of change records.

    ``decoded=True`` takes a stream of decoded rows, such as the typed change
    table written by ``log_decode_landing_job`` (its after-image columns follow
    the same decode rules), so a large log is parsed once for all views instead
    of once per view.
    """
    spark = stream.sparkSession
    rows = stream.select(*PLAY_FIELDS) if decoded else env.play_rows(stream, PLAY_FIELDS)
    few, many = few_keys_partitions(spark), many_keys_partitions(spark)
    return [
        View("genre_counts", plays.genre_counts(rows), modes[0], state_partitions=few),
        View("user_durations", plays.user_durations(rows), modes[1], state_partitions=many),
        View("artist_ranking", plays.artist_counts(rows), modes[2], plays.ranking_order(), state_partitions=many),
    ]


_GROUP = {"genre_counts": "genero", "user_durations": "usuario", "artist_ranking": "artista"}
_MEASURE = {"genre_counts": "plays", "user_durations": "total_duration", "artist_ranking": "plays"}
_VIEW_TAG = {"genre_counts": "genre", "user_durations": "user", "artist_ranking": "artist"}


def publish_to_collection(store: CollectionStore):
    """A batch callback that appends a view's rows to the collection, tagged with
    query and batch; the artist ranking also gets each artist's position."""

    def for_view(view: View):
        def write(df: DataFrame, epoch: int) -> None:
            measures: tuple[str, ...] = (_MEASURE[view.name],)
            if view.name == "artist_ranking":
                df = with_positions(df, plays.ranking_order())
                measures = ("plays", "position")
            docs = coll.view_documents(df, view.name, epoch, _GROUP[view.name], measures, F.col("created"))
            store.write_batch(docs, view.name, epoch)

        return write

    return for_view


def print_and_keep(results: str | None, num_rows: int = 20, truncate: bool = False):
    """A batch callback that prints a complete-mode view like the console sink
    (top rows only reach the driver) and, when ``results`` is given, keeps its
    latest full result there (a rewrite of the view per batch)."""

    def for_view(view: View):
        def show(df: DataFrame, epoch: int) -> None:
            print_batch(view.name, df, epoch, view.print_order, num_rows, truncate)
            if results:
                df.write.mode("overwrite").parquet(f"{results}/{view.name}")

        return show

    return for_view


def _long_views(spark: SparkSession, results: str) -> DataFrame:
    frames = []
    for name in ("genre_counts", "user_durations", "artist_ranking"):
        df = spark.read.parquet(f"{results}/{name}")
        measure = _MEASURE[name]
        frames.append(
            df.select(
                F.lit(_VIEW_TAG[name]).alias("view"),
                F.col(_GROUP[name]).alias("group_value"),
                (F.col("plays") if measure == "plays" else F.lit(None).cast("bigint")).alias("plays"),
                (F.col(measure) if measure == "total_duration" else F.lit(None).cast("bigint")).alias(
                    "total_duration"
                ),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def play_stats_console_job(
    spark: SparkSession, base: str, checkpoint_root: str | None = None, finite: bool = True, options: SourceOptions = None
) -> DataFrame | None:
    """The live job: three complete-mode views from one stream, printed each batch.

    Without ``checkpoint_root`` a launch rebuilds totals from the start of the
    log. With ``finite`` the views process what the topic holds now and the
    final totals of each view are returned; otherwise they run until one of
    them stops or fails (the others are then stopped) and only print.
    """
    work = run_dir(spark, "play_stats_console_job")
    views = play_views(topic_stream(spark, base, options=options))
    results = f"{work}/results" if finite else None
    run_views(views, print_and_keep(results), checkpoint_root or f"{work}/checkpoints", finite=finite)
    return _long_views(spark, results) if finite else None


def run_collection_views(
    spark: SparkSession,
    stream: DataFrame,
    store: CollectionStore,
    checkpoints: str,
    names=None,
    finite: bool = True,
    decoded: bool = False,
):
    """Genre and user views in update mode, the artist ranking in complete mode,
    each appended to the collection after every batch."""
    views = play_views(stream, ("update", "update", "complete"), decoded)
    chosen = [v for v in views if names is None or v.name in names]
    for view in chosen:
        # Within a stream this is the batch's time, which the checkpoint keeps: a retried batch has the same ids.
        view.frame = view.frame.withColumn("created", F.current_timestamp())
    run_views(chosen, publish_to_collection(store), checkpoints, finite=finite)


def _collection_rows(spark: SparkSession, store: CollectionStore) -> DataFrame:
    return coll.typed_documents(store.read(spark))


def play_stats_collection_job(
    spark: SparkSession,
    base: str,
    store: CollectionStore | None = None,
    checkpoints: str | None = None,
    finite: bool = True,
    options: SourceOptions = None,
) -> DataFrame:
    """The intended job: the three views appended to the results collection.

    A restart with the same ``store`` and ``checkpoints`` resumes the running totals.
    """
    path, beside = job_paths(spark, "play_stats_collection_job", store and store.path, checkpoints)
    store = store or CollectionStore(path)
    run_collection_views(spark, topic_stream(spark, base, options=options), store, beside, finite=finite)
    return _collection_rows(spark, store).select(
        "query", "epoch", "genero", "usuario", "artista", "plays", "total_duration"
    )


def _one_view(spark: SparkSession, base: str, name: str, options: SourceOptions = None) -> DataFrame:
    work = run_dir(spark, name)
    store = CollectionStore(f"{work}/collection")
    run_collection_views(spark, topic_stream(spark, base, options=options), store, f"{work}/checkpoints", names=(name,))
    return _collection_rows(spark, store).where(F.col("query") == name)


def genre_counts_updates(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """Running plays per genre, emitted for the genres each batch touched."""
    return _one_view(spark, base, "genre_counts", options).select("epoch", "genero", "plays")


def user_durations_updates(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """Running duration per user, emitted for the users each batch touched."""
    return _one_view(spark, base, "user_durations", options).select("epoch", "usuario", "total_duration")


def artist_ranking_history(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The full artist ranking after every batch, kept as a history."""
    work = run_dir(spark, "artist_ranking_history")
    store = CollectionStore(f"{work}/collection")
    run_collection_views(spark, topic_stream(spark, base, options=options), store, f"{work}/checkpoints", names=("artist_ranking",))
    docs = store.read(spark)
    position = F.get_json_object("doc", "$.position").cast("bigint")
    typed = coll.typed_documents(docs.withColumn("position", position), keep=("position",))
    return typed.select("epoch", "position", "artista", "plays")


# --- raw and decoded record streams --------------------------------------------------


def land_stream(stream: DataFrame, path: str, checkpoint: str, finite: bool = True, partitions: int | None = None):
    """Appends a stream to a Parquet table; the file sink commits each batch once."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return run_job(writer, stream.sparkSession, partitions, finite)


def change_stream_scan(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: SourceOptions = None,
) -> DataFrame:
    """Subscribes to the topic from the earliest offset and lands every record at ``target``.

    A restart with the same ``target`` goes on after the last landed record. If not
    ``finite``, the job runs until it's stopped.
    """
    target, checkpoint = job_paths(spark, "change_stream_scan", target, checkpoint)
    land_stream(topic_stream(spark, base, options=options), target, checkpoint, finite)
    return spark.read.parquet(target).select(*LOG_COLUMNS)


def dedup_records(stream: DataFrame) -> DataFrame:
    """Drops records repeated at the same (topic, partition, offset), however late.

    The state holds the position of every record seen, so a long-running stream
    wants the RocksDB state store, which keeps it on disk.
    """
    return stream.dropDuplicates(["topic", "partition", "offset"])


def stream_dedup_messages(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: SourceOptions = None,
) -> DataFrame:
    """Lands each distinct log record once at ``target``, whatever the redelivery.

    A restart with the same ``target`` still knows the records landed before.
    """
    target, checkpoint = job_paths(spark, "stream_dedup_messages", target, checkpoint)
    records = dedup_records(topic_stream(spark, base, None, options))
    land_stream(records, target, checkpoint, finite, many_keys_partitions(spark))
    return spark.read.parquet(target).select(*LOG_COLUMNS)


def typed_changes(stream: DataFrame) -> DataFrame:
    """The typed change table: one row per record, envelope fields as columns."""
    fields = {
        "op": "op",
        "source_ms": "source.ts_ms",
        "lsn": "source.lsn",
        "after_id": "after.id",
        **{f: f"after.{f}" for f in VALUE_FIELDS},
    }
    parsed = env.with_envelope(stream, fields, unwrapped=False, wrapped_flag="wrapped")
    return parsed.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_ts"),
        env.key_id("key").alias("key_id"),
        F.col("value").isNull().alias("is_tombstone"),
        "wrapped",
        "op",
        F.timestamp_millis("source_ms").alias("source_ts"),
        "lsn",
        "after_id",
        *VALUE_FIELDS,
    )


def log_decode_landing_job(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: SourceOptions = None,
) -> DataFrame:
    """Decodes the topic once into a typed change table at ``target``.

    A restart with the same ``target`` neither loses nor repeats rows.
    """
    target, checkpoint = job_paths(spark, "log_decode_landing_job", target, checkpoint)
    land_stream(typed_changes(topic_stream(spark, base, options=options)), target, checkpoint, finite)
    return spark.read.parquet(target)


def hourly_genre_plays_stream(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    checkpoint: str | None = None,
    finite: bool = True,
    options: SourceOptions = None,
) -> DataFrame:
    """Plays per genre per hour of commit time, late records counted in their hour.

    The windowed count runs in update mode without a watermark, so a record
    arriving hours late still updates its hour; each batch's updated windows
    replace their rows in the ``VersionedTable`` at ``target``. A restart with the
    same ``target`` goes on after the last batch.
    """
    target, checkpoint = job_paths(spark, "hourly_genre_plays_stream", target, checkpoint)
    windows = VersionedTable(spark, target)
    parsed = env.with_envelope(
        topic_stream(spark, base, options=options), {"ms": "source.ts_ms", "genero": "after.genero"}, unwrapped=False
    )
    events = parsed.where(F.col("ms").isNotNull()).select(
        F.timestamp_millis("ms").alias("event_ts"), "genero"
    )
    counts = events.groupBy(F.window("event_ts", "1 hour"), "genero").agg(F.count(F.lit(1)).alias("plays"))
    rows = counts.select(F.col("window.start").alias("window_start"), "genero", "plays")

    def write(df: DataFrame, _epoch: int) -> None:
        upsert_rows(df, windows, ["window_start", "genero"])

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    run_job(writer, spark, few_keys_partitions(spark), finite)
    return windows.read()


def session_plays(stream: DataFrame) -> DataFrame:
    """New plays (op 'c') with commit time, log position and user, for sessionizing."""
    fields = {"op": "op", "ms": "source.ts_ms", "lsn": "source.lsn", "id": "after.id",
              "usuario": "after.usuario", "duracao": "after.duracao"}
    parsed = env.with_envelope(stream, fields)
    return parsed.where(
        (F.col("op") == "c") & F.col("ms").isNotNull() & F.col("lsn").isNotNull() & F.col("usuario").isNotNull()
    ).select("id", "lsn", "ms", "usuario", "duracao")


def listening_sessions(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """Listening sessions over every new play of the topic, however late it arrived.

    The stream lands each new play once (keyed by row id and log position);
    sessions are then cut over all landed plays, so arrival order does not
    matter.
    """
    work = run_dir(spark, "listening_sessions")
    land_stream(session_plays(topic_stream(spark, base, options=options)), f"{work}/plays", f"{work}/checkpoint")
    landed = spark.read.parquet(f"{work}/plays").dropDuplicates(["id", "lsn"])
    return sessions(landed.withColumnRenamed("lsn", "seq"))


def approx_distinct_users_stream(spark: SparkSession, base: str, lg_k: int = 14, options: SourceOptions = None) -> DataFrame:
    """A running distinct-user estimate per genre with a fixed-size sketch per genre."""
    work = run_dir(spark, "approx_distinct_users_stream")
    rows = env.play_rows(topic_stream(spark, base, options=options), ("usuario", "genero"))
    sketches = rows.groupBy("genero").agg(distinct_sketch(F.col("usuario"), lg_k).alias("sketch"))

    def keep(df: DataFrame, _epoch: int) -> None:
        df.select("genero", F.hll_sketch_estimate("sketch").alias("users")).write.mode("overwrite").parquet(
            f"{work}/estimates"
        )

    run_to_end(
        sketches.writeStream.outputMode("complete").foreachBatch(keep).option("checkpointLocation", f"{work}/checkpoint"),
        spark,
        few_keys_partitions(spark),
    )
    return spark.read.parquet(f"{work}/estimates")


# --- SQL statements (DuckDB) of the final results of one run over the table ---

CHANGE_STREAM_SCAN_SQL = f"SELECT * FROM change_log WHERE topic = '{MUSIC_TOPIC}'"

STREAM_DEDUP_MESSAGES_SQL = 'SELECT DISTINCT ON (topic, partition, "offset") * FROM change_log'

PLAY_STATS_CONSOLE_JOB_SQL = PLAY_STATS_FINAL_SQL

GENRE_COUNTS_UPDATES_SQL = f"WITH {PLAYS_CTE} SELECT CAST(0 AS BIGINT) AS epoch, genero, COUNT(*) AS plays FROM plays GROUP BY genero"

USER_DURATIONS_UPDATES_SQL = (
    f"WITH {PLAYS_CTE} SELECT CAST(0 AS BIGINT) AS epoch, usuario, "
    "CAST(SUM(duracao) AS BIGINT) AS total_duration FROM plays GROUP BY usuario"
)

ARTIST_RANKING_HISTORY_SQL = f"""WITH {PLAYS_CTE}, c AS (SELECT artista, COUNT(*) AS plays FROM plays GROUP BY artista)
SELECT CAST(0 AS BIGINT) AS epoch,
       CAST(ROW_NUMBER() OVER (ORDER BY plays DESC, artista ASC NULLS LAST) AS BIGINT) AS position, artista, plays
FROM c"""

PLAY_STATS_COLLECTION_JOB_SQL = f"""WITH {PLAYS_CTE}
SELECT 'genre_counts' AS query, CAST(0 AS BIGINT) AS epoch, genero, CAST(NULL AS VARCHAR) AS usuario,
       CAST(NULL AS VARCHAR) AS artista, COUNT(*) AS plays, CAST(NULL AS BIGINT) AS total_duration
FROM plays GROUP BY genero
UNION ALL
SELECT 'user_durations', 0, NULL, usuario, NULL, NULL, CAST(SUM(duracao) AS BIGINT) FROM plays GROUP BY usuario
UNION ALL
SELECT 'artist_ranking', 0, NULL, NULL, artista, COUNT(*), NULL FROM plays GROUP BY artista"""

HOURLY_GENRE_PLAYS_STREAM_SQL = f"""WITH {MSG_CTE}, t AS (
  SELECT {sql_long('j', '$.payload.source.ts_ms')} AS ms, {sql_str('j', '$.payload.after.genero')} AS genero FROM msg
)
SELECT time_bucket(INTERVAL 1 hour, make_timestamp(ms * 1000)) AS window_start, genero, COUNT(*) AS plays
FROM t WHERE ms IS NOT NULL GROUP BY window_start, genero"""

LISTENING_SESSIONS_SQL = f"""WITH {MSG_CTE}, p AS (
  SELECT {sql_env('after.id', 'int')} AS id, {sql_env('source.lsn', 'long')} AS lsn,
         {sql_env('source.ts_ms', 'long')} AS ms, {sql_env('after.usuario')} AS usuario,
         {sql_env('after.duracao', 'int')} AS duracao, {sql_env('op')} AS op
  FROM msg
), d AS (
  SELECT DISTINCT ON (id, lsn) * FROM p
  WHERE op = 'c' AND ms IS NOT NULL AND lsn IS NOT NULL AND usuario IS NOT NULL
), g AS (
  SELECT *, LAG(ms) OVER (PARTITION BY usuario ORDER BY ms, lsn) AS prev FROM d
), s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR ms - prev > 1800000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY usuario ORDER BY ms, lsn ROWS UNBOUNDED PRECEDING) AS sn
  FROM g
)
SELECT usuario, make_timestamp(MIN(ms) * 1000) AS session_start, make_timestamp(MAX(ms) * 1000) AS session_end,
       COUNT(*) AS plays, CAST(SUM(duracao) AS BIGINT) AS total_duration
FROM s GROUP BY usuario, sn"""

_KJ = "TRY_CAST(try(decode(key)) AS JSON)"

LOG_DECODE_LANDING_JOB_SQL = f"""WITH {MSG_CTE}
SELECT partition, "offset", "timestamp" AS record_ts,
       CASE WHEN json_type({_KJ}, '$.payload') = 'OBJECT' THEN TRY_CAST(json_extract_string({_KJ}, '$.payload.id') AS BIGINT)
            ELSE TRY_CAST(json_extract_string({_KJ}, '$.id') AS BIGINT) END AS key_id,
       value IS NULL AS is_tombstone,
       COALESCE(json_type(j, '$.payload') = 'OBJECT', false) AS wrapped,
       {sql_str('j', '$.payload.op')} AS op,
       make_timestamp({sql_long('j', '$.payload.source.ts_ms')} * 1000) AS source_ts,
       {sql_long('j', '$.payload.source.lsn')} AS lsn,
       {sql_int('j', '$.payload.after.id')} AS after_id,
       {sql_str('j', '$.payload.after.usuario')} AS usuario, {sql_str('j', '$.payload.after.nome')} AS nome,
       {sql_str('j', '$.payload.after.artista')} AS artista, {sql_int('j', '$.payload.after.duracao')} AS duracao,
       {sql_str('j', '$.payload.after.genero')} AS genero
FROM msg"""

DISTINCT_USERS_EXACT_SQL = f"WITH {PLAYS_CTE} SELECT genero, COUNT(DISTINCT usuario) AS users FROM plays GROUP BY genero"


# --- single views and the console sink --------------------------------------------------


def keep_latest(results: str):
    """A batch callback that keeps a complete-mode view's latest full result."""

    def for_view(view: View):
        def keep(df: DataFrame, epoch: int) -> None:
            out = with_positions(df, plays.ranking_order()) if view.name == "artist_ranking" else df
            out.write.mode("overwrite").parquet(f"{results}/{view.name}")

        return keep

    return for_view


def _complete_view(spark: SparkSession, base: str, name: str, options: SourceOptions = None) -> DataFrame:
    work = run_dir(spark, name + "_complete")
    views = [v for v in play_views(topic_stream(spark, base, options=options)) if v.name == name]
    run_views(views, keep_latest(f"{work}/results"), f"{work}/checkpoints")
    return spark.read.parquet(f"{work}/results/{name}")


def genre_counts_complete(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The genre view maintained in complete mode: every genre after each batch."""
    return _complete_view(spark, base, "genre_counts", options).select("genero", "plays")


def user_durations_complete(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The user view maintained in complete mode."""
    return _complete_view(spark, base, "user_durations", options).select("usuario", "total_duration")


def artist_ranking_complete(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The artist ranking maintained in complete mode and ranked after each batch."""
    return _complete_view(spark, base, "artist_ranking", options).select("position", "artista", "plays").orderBy("position")


def multi_view_fanout(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The three views fed from one source; their final results tagged by view."""
    work = run_dir(spark, "multi_view_fanout")
    run_views(play_views(topic_stream(spark, base, options=options)), keep_latest(f"{work}/results"), f"{work}/checkpoints")
    return _long_views(spark, f"{work}/results")


def replay_rebuild(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """Two launches without a kept checkpoint: each rebuilds the totals from the
    start of the log, so the second launch's totals equal the first's."""
    for _ in range(2):
        work = run_dir(spark, "replay_rebuild")
        run_views(play_views(topic_stream(spark, base, options=options)), keep_latest(f"{work}/results"), f"{work}/checkpoints")
    return _long_views(spark, f"{work}/results")


def console_sink(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The three views through Spark's console sink (untruncated, 20 rows shown).

    Returns, per view and batch, the number of result rows the sink received,
    read from each query's progress reports.
    """
    work = run_dir(spark, "console_sink")
    rows = []
    for view in play_views(topic_stream(spark, base, options=options)):
        frame = view.frame.orderBy(*view.print_order) if view.print_order else view.frame
        writer = to_console(frame, "complete", checkpoint=f"{work}/{view.name}")
        with all_progress(spark) as reports:
            run_to_end(writer, spark, view.state_partitions)
        rows += [(view.name, batch, shown) for batch, read, shown in reports if read or shown > 0]
    return spark.createDataFrame(rows, "view string, epoch bigint, output_rows bigint")


def collection_append(spark: SparkSession, base: str, options: SourceOptions = None) -> DataFrame:
    """The documents the three views append to the collection: ``_id``, writer
    ``query``, batch ``epoch`` and the document text."""
    work = run_dir(spark, "collection_append")
    store = CollectionStore(f"{work}/collection")
    run_collection_views(spark, topic_stream(spark, base, options=options), store, f"{work}/checkpoints")
    return spark.read.parquet(f"{work}/collection").select("_id", "query", "epoch", "doc")


GENRE_COUNTS_COMPLETE_SQL = f"WITH {PLAYS_CTE} SELECT genero, COUNT(*) AS plays FROM plays GROUP BY genero"

USER_DURATIONS_COMPLETE_SQL = (
    f"WITH {PLAYS_CTE} SELECT usuario, CAST(SUM(duracao) AS BIGINT) AS total_duration FROM plays GROUP BY usuario"
)

ARTIST_RANKING_COMPLETE_SQL = f"""WITH {PLAYS_CTE}, c AS (SELECT artista, COUNT(*) AS plays FROM plays GROUP BY artista)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY plays DESC, artista ASC NULLS LAST) AS BIGINT) AS position, artista, plays
FROM c"""

MULTI_VIEW_FANOUT_SQL = PLAY_STATS_FINAL_SQL
REPLAY_REBUILD_SQL = PLAY_STATS_FINAL_SQL


# --- stop and resume ----------------------------------------------------------------


def _stage(log: DataFrame, folder: str, first: bool, cut) -> None:
    part = log.where(F.col("timestamp") < F.lit(cut)) if first else log.where(F.col("timestamp") >= F.lit(cut))
    part.write.mode("append").parquet(folder)


def stream_restart_resume(spark: SparkSession, base: str) -> DataFrame:
    """Stops the three play views half way through the log and restarts them.

    The topic lands as two increments, split at the middle of its time range. The
    views run over the first, stop, and start again from their checkpoints after the
    second has landed. Each increment is decoded once for all three. Returns the totals
    in the last document of every group.
    """
    work = run_dir(spark, "stream_restart_resume")
    landing = f"{work}/topic"
    log = music_log(spark, base)
    bounds = log.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    store = CollectionStore(f"{work}/collection")
    checkpoints = f"{work}/checkpoints"

    def run_landed() -> None:
        records = read_change_stream(spark, landing, options={"recursiveFileLookup": "true"})
        rows = env.play_rows(records, PLAY_FIELDS)
        land_stream(rows, f"{work}/plays", f"{work}/plays.checkpoint")
        decoded = spark.readStream.schema(rows.schema).options(**rate_limited("parquet", None)).parquet(f"{work}/plays")
        run_collection_views(spark, decoded, store, checkpoints, decoded=True)

    _stage(log, f"{landing}/part=0", True, cut)
    run_landed()
    _stage(log, f"{landing}/part=1", False, cut)
    run_landed()

    docs = coll.typed_documents(store.read(spark))
    tag = {"genre_counts": "genre", "user_durations": "user", "artist_ranking": "artist"}
    group = (
        F.when(F.col("query") == "genre_counts", F.col("genero"))
        .when(F.col("query") == "user_durations", F.col("usuario"))
        .otherwise(F.col("artista"))
    )
    view = F.when(F.col("query") == "genre_counts", tag["genre_counts"]).when(
        F.col("query") == "user_durations", tag["user_durations"]
    ).otherwise(tag["artist_ranking"])
    last = docs.select(view.alias("view"), group.alias("group_value"), "epoch", "plays", "total_duration").groupBy(
        "view", "group_value"
    ).agg(F.max_by(F.struct("plays", "total_duration"), "epoch").alias("t"))
    return last.select("view", "group_value", "t.plays", "t.total_duration")


STREAM_RESTART_RESUME_SQL = PLAY_STATS_FINAL_SQL

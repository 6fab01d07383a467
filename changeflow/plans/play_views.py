"""Batch plans of the play views over the landed change log and the table.

Every plan reads the music topic, decodes only the after-image fields it needs
and aggregates with Spark's partial/final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.functions.ordering import with_positions
from changeflow.operators import plays
from changeflow.plans.common import MSG_CTE, PLAYS_CTE, music_log, plays_cte, sql_int, sql_long, sql_str, table
from changeflow.session import materialize

# --- decode path -------------------------------------------------------------


def value_decode(spark: SparkSession, base: str) -> DataFrame:
    """Message values of the music topic as UTF-8 text."""
    log = music_log(spark, base)
    return log.select("partition", "offset", env.value_text("value").alias("text"))


def envelope_parse(spark: SparkSession, base: str) -> DataFrame:
    """Message values parsed against the reader's envelope; ``after`` as a struct."""
    log = env.parse_envelopes(music_log(spark, base))
    return log.select("partition", "offset", F.col("data.payload.after").alias("after"))


def after_image(spark: SparkSession, base: str) -> DataFrame:
    """One flat six-column play row per message of the music topic."""
    return env.play_rows(music_log(spark, base), keep=("partition", "offset"))


AFTER_IMAGE_SQL = f"""WITH {PLAYS_CTE}
SELECT partition, "offset", id, usuario, nome, artista, duracao, genero FROM plays"""

VALUE_DECODE_SQL = """SELECT partition, "offset", try(decode(value)) AS text
FROM change_log WHERE topic = 'musicdb-server.public.music'"""

# --- event views ---------------------------------------------------------------


def _rows(spark: SparkSession, base: str, fields) -> DataFrame:
    return env.play_rows(music_log(spark, base), fields)


def genre_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change events per genre over the whole topic."""
    return plays.genre_counts(_rows(spark, base, ("genero",)))


def user_durations(spark: SparkSession, base: str) -> DataFrame:
    """Summed duration per user over the whole topic."""
    return plays.user_durations(_rows(spark, base, ("usuario", "duracao")))


def artist_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change events per artist over the whole topic."""
    return plays.artist_counts(_rows(spark, base, ("artista",)))


def artist_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every artist group numbered by events, most first; no limit."""
    return plays.artist_ranking(_rows(spark, base, ("artista",)))


def artist_top20(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty rows of the artist ranking, as the console shows it."""
    return plays.artist_ranking(_rows(spark, base, ("artista",)), limit=20)


def user_genre_durations(spark: SparkSession, base: str) -> DataFrame:
    """Events and summed duration per (user, genre)."""
    return plays.user_genre_durations(_rows(spark, base, ("usuario", "genero", "duracao")))


def artist_listener_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users and events per non-null artist."""
    return plays.artist_listener_counts(_rows(spark, base, ("artista", "usuario")))


def exactly_once_play_stats(spark: SparkSession, base: str) -> DataFrame:
    """The three views counted once per distinct message (equal key and value bytes).

    Messages are parsed where they are read, and only a digest of the key and
    value plus the four parsed fields travel through the dedup shuffle, never
    the raw JSON bytes.
    """
    log = music_log(spark, base)
    after = env.after_struct("value", ("usuario", "artista", "duracao", "genero"))
    digested = log.select(
        F.sha2("key", 256).alias("kd"),
        F.sha2("value", 256).alias("vd"),
        *[after.getField(f).alias(f) for f in ("usuario", "artista", "duracao", "genero")],
    )
    distinct = digested.dropDuplicates(["kd", "vd"])
    return plays.three_views(distinct)


def play_stats_final(spark: SparkSession, base: str) -> DataFrame:
    """Final totals of the three views, every event counted (batch form)."""
    return plays.three_views(_rows(spark, base, ("usuario", "artista", "duracao", "genero")))


GENRE_COUNTS_SQL = f"""WITH {PLAYS_CTE}
SELECT genero, COUNT(*) AS plays FROM plays GROUP BY genero"""

USER_DURATIONS_SQL = f"""WITH {PLAYS_CTE}
SELECT usuario, CAST(SUM(duracao) AS BIGINT) AS total_duration FROM plays GROUP BY usuario"""

ARTIST_COUNTS_SQL = f"""WITH {PLAYS_CTE}
SELECT artista, COUNT(*) AS plays FROM plays GROUP BY artista"""

ARTIST_RANKING_SQL = f"""WITH {PLAYS_CTE}, c AS (
  SELECT artista, COUNT(*) AS plays FROM plays GROUP BY artista
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY plays DESC, artista ASC NULLS LAST) AS BIGINT) AS position,
       artista, plays
FROM c ORDER BY position"""

ARTIST_TOP20_SQL = ARTIST_RANKING_SQL + " LIMIT 20"

USER_GENRE_DURATIONS_SQL = f"""WITH {PLAYS_CTE}
SELECT usuario, genero, COUNT(*) AS plays, CAST(SUM(duracao) AS BIGINT) AS total_duration
FROM plays GROUP BY usuario, genero"""

ARTIST_LISTENER_COUNTS_SQL = f"""WITH {PLAYS_CTE}
SELECT artista, COUNT(DISTINCT usuario) AS listeners, COUNT(*) AS plays
FROM plays WHERE artista IS NOT NULL GROUP BY artista"""

THREE_VIEWS_SELECT = """
SELECT 'genre' AS view, genero AS group_value, COUNT(*) AS plays, CAST(NULL AS BIGINT) AS total_duration
FROM plays GROUP BY genero
UNION ALL
SELECT 'user', usuario, CAST(NULL AS BIGINT), CAST(SUM(duracao) AS BIGINT) FROM plays GROUP BY usuario
UNION ALL
SELECT 'artist', artista, COUNT(*), CAST(NULL AS BIGINT) FROM plays GROUP BY artista"""

PLAY_STATS_FINAL_SQL = f"WITH {PLAYS_CTE}{THREE_VIEWS_SELECT}"

EXACTLY_ONCE_PLAY_STATS_SQL = (
    "WITH " + plays_cte("(SELECT DISTINCT ON (key, value) * FROM msg)") + THREE_VIEWS_SELECT
)

# --- table views -----------------------------------------------------------------


def genre_counts_current(spark: SparkSession, base: str) -> DataFrame:
    """Rows per genre in the current table."""
    return plays.genre_rows_current(table(spark, base, "music", ["genero"]))


def user_durations_current(spark: SparkSession, base: str) -> DataFrame:
    """Summed duration and rows per user in the current table."""
    return plays.user_durations_current(table(spark, base, "music", ["usuario", "duracao"]))


GENRE_COUNTS_CURRENT_SQL = "SELECT genero, COUNT(*) AS rows FROM music GROUP BY genero"

USER_DURATIONS_CURRENT_SQL = """SELECT usuario, CAST(SUM(duracao) AS BIGINT) AS total_duration,
       COUNT(*) AS rows FROM music GROUP BY usuario"""

ENVELOPE_PARSE_SQL = f"""WITH {MSG_CTE}
SELECT partition, "offset",
       CASE WHEN json_type(j, '$.payload.after') = 'OBJECT' THEN struct_pack(
         id := {sql_int('j', '$.payload.after.id')}, usuario := {sql_str('j', '$.payload.after.usuario')},
         nome := {sql_str('j', '$.payload.after.nome')}, artista := {sql_str('j', '$.payload.after.artista')},
         duracao := {sql_int('j', '$.payload.after.duracao')}, genero := {sql_str('j', '$.payload.after.genero')})
       END AS after
FROM msg"""


def artist_ranking_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The artist ranking per UTC day of commit time (wrapped envelopes with a
    numeric ``source.ts_ms``), positions restarting each day."""
    log = env.with_envelope(
        music_log(spark, base), {"ms": "source.ts_ms", "artista": "after.artista"}, unwrapped=False
    )
    dated = log.where(F.col("ms").isNotNull()).select(
        F.date_from_unix_date(F.floor(F.col("ms") / F.lit(86400000)).cast("int")).alias("day"), "artista"
    )
    counts = dated.groupBy("day", "artista").agg(F.count(F.lit(1)).alias("plays"))
    ranked = with_positions(counts, plays.ranking_order(), group="day")
    return ranked.select("day", "position", "artista", "plays")


ARTIST_RANKING_BY_DAY_SQL = f"""WITH {MSG_CTE}, t AS (
  SELECT {sql_long('j', '$.payload.source.ts_ms')} AS ms, {sql_str('j', '$.payload.after.artista')} AS artista FROM msg
), c AS (
  SELECT CAST(to_timestamp(ms / 1000.0) AS DATE) AS day, artista, COUNT(*) AS plays FROM t WHERE ms IS NOT NULL GROUP BY day, artista
)
SELECT day, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY plays DESC, artista ASC NULLS LAST) AS BIGINT) AS position,
       artista, plays
FROM c"""


def _monday(day):
    # days back to the Monday of the week (dayofweek: Sunday 1 .. Saturday 7)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def user_retention_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Per week of commit time (UTC, from Monday) and genre: users with change
    events, and how many of them have events of that genre again the next week.

    Counts distinct (week, genre, user) once each and matches them with the
    following week by an equi-join, so no user or genre becomes one task.
    """
    log = env.with_envelope(
        music_log(spark, base),
        {"ms": "source.ts_ms", "usuario": "after.usuario", "genero": "after.genero"},
        unwrapped=False,
    )
    day = F.date_from_unix_date(F.floor(F.col("ms") / F.lit(86400000)).cast("int"))
    # both sides of the week-to-week join read one written copy of the
    # distinct (week, genre, user) rows, so the log is decoded once
    active = materialize(
        log.where(F.col("ms").isNotNull() & F.col("usuario").isNotNull())
        .select(_monday(day).alias("week_start"), "genero", "usuario")
        .distinct(),
        "user_retention_weekly",
        "active",
    )
    following = active.select(
        F.date_sub("week_start", 7).alias("_w"), F.col("genero").alias("_g"), F.col("usuario").alias("_u")
    )
    key = [
        F.col("week_start") == F.col("_w"),
        F.col("genero").eqNullSafe(F.col("_g")),
        F.col("usuario") == F.col("_u"),
    ]
    matched = active.join(following, key, "left").select("week_start", "genero", "_u")
    return matched.groupBy("week_start", "genero").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count("_u").alias("retained_users"),
    ).withColumn("retention", F.col("retained_users") / F.col("active_users"))


USER_RETENTION_WEEKLY_SQL = f"""WITH {MSG_CTE}, t AS (
  SELECT {sql_long('j', '$.payload.source.ts_ms')} AS ms, {sql_str('j', '$.payload.after.usuario')} AS usuario,
         {sql_str('j', '$.payload.after.genero')} AS genero FROM msg
), a AS (
  SELECT DISTINCT CAST(date_trunc('week', CAST(to_timestamp(ms / 1000.0) AS DATE)) AS DATE) AS week_start, genero, usuario
  FROM t WHERE ms IS NOT NULL AND usuario IS NOT NULL
)
SELECT a.week_start, a.genero, COUNT(*) AS active_users, COUNT(n.usuario) AS retained_users,
       COUNT(n.usuario) / COUNT(*) AS retention
FROM a LEFT JOIN a n ON n.week_start = a.week_start + INTERVAL 7 DAY AND n.genero IS NOT DISTINCT FROM a.genero
                        AND n.usuario = a.usuario
GROUP BY a.week_start, a.genero"""

"""Loading the project's tables from a folder, and SQL shared by the result statements.

A plan function takes ``(spark, base)`` where ``base`` is a folder holding one
Parquet table per name (``change_log.parquet``, ``music.parquet``, ...).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import MUSIC_TOPIC
from changeflow.sources.log import read_change_log, read_change_stream
from changeflow.sources.tables import read_table


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def music_log(spark: SparkSession, base: str) -> DataFrame:
    """Records of the music topic from the landed change log."""
    return read_change_log(spark, table_path(base, "change_log"), MUSIC_TOPIC)


def full_log(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the landed change log, all topics."""
    return read_change_log(spark, table_path(base, "change_log"), None)


def topic_stream(
    spark: SparkSession, base: str, topic: str | None = MUSIC_TOPIC, options: Mapping[str, str] | None = None
) -> DataFrame:
    """The landed topic as a stream: every ``change_log*.parquet`` in the folder, each a file or a folder of files.

    ``options`` are those of the stream's source, such as the size of a batch. A
    ``pathGlobFilter`` among them picks files by name in the folder itself instead.
    """
    path = base if "pathGlobFilter" in (options or {}) else table_path(base, "change_log*")
    return read_change_stream(spark, path, topic, options=options)


def table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    df = read_table(spark, table_path(base, name), columns=None)
    return df.select(*columns) if columns else df


# --- SQL building blocks for statements of each query's result (DuckDB dialect) ---
# Play rows: the reader's decode of payload.after. Strings keep another JSON
# value's text; INT fields accept only integer tokens that fit 32 bits.


def sql_int(j: str, path: str) -> str:
    e = f"json_extract({j}, '{path}')"
    return (
        f"CASE WHEN json_type({e}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({j}, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string({j}, '{path}') AS INTEGER) END"
    )


def sql_long(j: str, path: str) -> str:
    e = f"json_extract({j}, '{path}')"
    return (
        f"CASE WHEN json_type({e}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({j}, '{path}') AS BIGINT) END"
    )


def sql_str(j: str, path: str) -> str:
    return f"json_extract_string({j}, '{path}')"


def sql_env(path: str, kind: str = "str", j: str = "j") -> str:
    """Envelope field under payload, or at the top level when there is no object payload."""
    f = {"str": sql_str, "int": sql_int, "long": sql_long}[kind]
    return (
        f"CASE WHEN json_type({j}, '$.payload') = 'OBJECT' THEN {f(j, '$.payload.' + path)} "
        f"ELSE {f(j, '$.' + path)} END"
    )


MSG_CTE = f"""msg AS (
  SELECT key, value, topic, partition, "offset", "timestamp",
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
  FROM change_log
  WHERE topic = '{MUSIC_TOPIC}'
)"""


def plays_cte(source: str = "msg") -> str:
    """``msg`` and ``plays`` CTEs; ``source`` is the relation the play rows come from."""
    return f"""{MSG_CTE}, plays AS (
  SELECT partition, "offset",
         {sql_int('j', '$.payload.after.id')} AS id,
         {sql_str('j', '$.payload.after.usuario')} AS usuario,
         {sql_str('j', '$.payload.after.nome')} AS nome,
         {sql_str('j', '$.payload.after.artista')} AS artista,
         {sql_int('j', '$.payload.after.duracao')} AS duracao,
         {sql_str('j', '$.payload.after.genero')} AS genero
  FROM {source}
)"""


PLAYS_CTE = plays_cte()


CHANGES_CTE = f"""{MSG_CTE}, e AS (
  SELECT partition, "offset", {sql_env('op')} AS op, {sql_env('source.lsn', 'long')} AS lsn,
         {sql_env('source.ts_ms', 'long')} AS ms,
         {sql_env('after.id', 'int')} AS after_id, {sql_env('before.id', 'int')} AS before_id,
         {sql_env('after.usuario')} AS usuario, {sql_env('after.nome')} AS nome,
         {sql_env('after.artista')} AS artista, {sql_env('after.duracao', 'int')} AS duracao,
         {sql_env('after.genero')} AS genero
  FROM msg
), chg AS (
  SELECT partition, "offset", CAST(CASE WHEN op = 'd' THEN before_id ELSE after_id END AS BIGINT) AS id,
         op, lsn, ms, usuario, nome, artista, duracao, genero
  FROM e WHERE op IN ('r', 'c', 'u', 'd')
)"""

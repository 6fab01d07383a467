"""Batch plans that audit the landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.operators import audit
from changeflow.plans.common import MSG_CTE, full_log, music_log, sql_env, sql_long, sql_str
from changeflow.schemas import MUSIC_TOPIC
from changeflow.session import run_dir, unsorted_folders


def change_op_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and distinct keys per topic and change kind."""
    return audit.op_kinds(full_log(spark, base))


def log_offset_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts, offset range, gaps, repeats and backward timestamps per topic partition."""
    return audit.offset_audit(full_log(spark, base))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the music topic delivered more than once."""
    return audit.duplicate_deliveries(music_log(spark, base))


def capture_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily distribution of the delay from commit to append."""
    return audit.delay_stats(music_log(spark, base))


def late_record_report(spark: SparkSession, base: str, limit_s: float = 3600.0) -> DataFrame:
    """Records appended more than an hour after commit."""
    return audit.late_records(music_log(spark, base), limit_s)


def key_order_violations(spark: SparkSession, base: str) -> DataFrame:
    """Records carrying an older change than one at a lower offset of the same key."""
    return audit.order_violations(music_log(spark, base))


def malformed_message_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Sets aside messages that fail envelope validation, with the reason.

    One validation pass writes every record once, split by outcome:
    ``outcome=quarantine`` holds failing rows with their reason and
    ``outcome=passed`` the other records unchanged, for later jobs to read.
    Returns the quarantined rows.
    """
    target = target or f"{run_dir(spark, 'malformed_message_quarantine')}/checked"
    checked = audit.quarantine_reasons(music_log(spark, base))
    outcome = F.when(F.col("reason").isNull(), "passed").otherwise("quarantine")
    written = checked.withColumn("outcome", outcome)
    with unsorted_folders(spark, 2):
        written.write.partitionBy("outcome").parquet(target)
    # the written schema, so a run with no failing (or no) rows still reads back
    back = spark.read.schema(written.schema).parquet(target)
    return back.where(F.col("outcome") == "quarantine").select("partition", "offset", "value", "reason")


def genre_trend_daily(spark: SparkSession, base: str) -> DataFrame:
    """Events per genre per UTC day of commit time (wrapped envelopes)."""
    log = env.with_envelope(
        music_log(spark, base), {"ms": "source.ts_ms", "genero": "after.genero"}, unwrapped=False
    )
    dated = log.where(F.col("ms").isNotNull()).select(audit.utc_day(F.col("ms")).alias("day"), "genero")
    return dated.groupBy("day", "genero").agg(F.count(F.lit(1)).alias("plays"))


def update_churn_per_row(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` rows with the most distinct update events."""
    log = env.with_envelope(
        music_log(spark, base), {"op": "op", "lsn": "source.lsn", "id": "after.id"}
    )
    updates = (
        log.where((F.col("op") == "u") & F.col("lsn").isNotNull() & F.col("id").isNotNull())
        .select(F.col("id").cast("bigint").alias("id"), "lsn")
        .dropDuplicates(["id", "lsn"])
    )
    counts = updates.groupBy("id").agg(F.count(F.lit(1)).alias("updates"))
    top = counts.orderBy(F.col("updates").desc(), F.col("id").asc()).limit(k)
    # at most k rows reach this window
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("updates").desc(), F.col("id").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "id", "updates").orderBy("rank")


# --- SQL statements of the results (DuckDB) ---------------------------------------

_ALL_MSG = """m AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
  FROM change_log
)"""


def _strict_str(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


CHANGE_OP_COUNTS_SQL = f"""WITH {_ALL_MSG}, k AS (
  SELECT topic, key,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN json_type(j) = 'OBJECT' THEN COALESCE(
           CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN {_strict_str('$.payload.op')}
                ELSE {_strict_str('$.op')} END, 'none')
         ELSE 'none' END AS kind
  FROM m
)
SELECT topic, kind, COUNT(*) AS records, COUNT(DISTINCT key) AS keys FROM k GROUP BY topic, kind"""

LOG_OFFSET_AUDIT_SQL = """WITH s AS (
  SELECT topic, partition, COUNT(*) AS records, COUNT(DISTINCT "offset") AS offsets,
         MIN("offset") AS min_offset, MAX("offset") AS max_offset,
         MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
  FROM change_log GROUP BY topic, partition
), d AS (
  SELECT DISTINCT topic, partition, "offset", "timestamp" FROM change_log
), p AS (
  SELECT *, LAG("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d
), b AS (
  SELECT topic, partition, COUNT(*) FILTER (WHERE "timestamp" < prev) AS backward
  FROM p GROUP BY topic, partition
)
SELECT s.topic, s.partition, records, offsets, min_offset, max_offset,
       max_offset - min_offset + 1 - offsets AS missing, records - offsets AS repeated,
       first_ts, last_ts, COALESCE(backward, 0) AS backward
FROM s LEFT JOIN b USING (topic, partition)"""

_KEY_ID = """CASE WHEN json_type(kj, '$.payload') = 'OBJECT' THEN TRY_CAST(json_extract_string(kj, '$.payload.id') AS BIGINT)
     ELSE TRY_CAST(json_extract_string(kj, '$.id') AS BIGINT) END"""

_KEYED = f"""(SELECT *, CASE WHEN json_valid(try(decode(key))) THEN try(decode(key))::JSON END AS kj
  FROM change_log WHERE topic = '{MUSIC_TOPIC}')"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""SELECT arg_min(partition, "offset") AS partition, MIN("offset") AS first_offset,
       COUNT(*) AS copies, COUNT(DISTINCT "offset") AS offsets, ANY_VALUE({_KEY_ID}) AS id
FROM {_KEYED}
GROUP BY key, value HAVING COUNT(*) >= 2"""

_TIMED = f"""{MSG_CTE}, t AS (
  SELECT *, {sql_env('source.ts_ms', 'long')} AS ms FROM msg
), d AS (
  SELECT *, (epoch_us("timestamp") - ms * 1000) / 1e6 AS delay FROM t WHERE ms IS NOT NULL
)"""

CAPTURE_DELAY_STATS_SQL = f"""WITH {_TIMED}
SELECT CAST(to_timestamp(ms / 1000.0) AS DATE) AS day, COUNT(*) AS records,
       list_sort(list(delay))[CAST(CEIL(0.5 * COUNT(*)) AS BIGINT)] AS p50,
       list_sort(list(delay))[CAST(CEIL(0.99 * COUNT(*)) AS BIGINT)] AS p99,
       MAX(delay) AS max_delay, COUNT(*) FILTER (WHERE delay > 60) AS over_minute
FROM d GROUP BY day"""

LATE_RECORD_REPORT_SQL = f"""WITH {_TIMED}
SELECT partition, "offset",
       CAST(COALESCE({sql_env('after.id', 'int')}, {sql_env('before.id', 'int')}) AS BIGINT) AS id,
       {sql_env('op')} AS op, make_timestamp(ms * 1000) AS source_ts, "timestamp" AS record_ts, delay AS delay_s
FROM d WHERE delay > 3600"""

KEY_ORDER_VIOLATIONS_SQL = f"""WITH {MSG_CTE}, r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset",
         {_KEY_ID.replace('kj', 'TRY_CAST(try(decode(key)) AS JSON)')} AS id,
         {sql_env('source.lsn', 'long')} AS lsn
  FROM msg WHERE {sql_env('source.lsn', 'long')} IS NOT NULL
), s AS (
  SELECT *, MAX(lsn) OVER (PARTITION BY partition, id ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_lsn FROM r
)
SELECT partition, "offset", id, lsn, max_prior_lsn FROM s WHERE lsn < max_prior_lsn"""


def _int_ok(path: str) -> str:
    return (
        f"(json_type(j, '{path}') IS NULL OR json_type(j, '{path}') = 'NULL' OR "
        f"(json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') AND "
        f"TRY_CAST(json_extract_string(j, '{path}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))"
    )


def _str_ok(path: str) -> str:
    return f"(json_type(j, '{path}') IS NULL OR json_type(j, '{path}') IN ('NULL', 'VARCHAR'))"


_FIELDS_OK = " AND ".join(
    _int_ok(f"$.payload.after.{f}") if f in ("id", "duracao") else _str_ok(f"$.payload.after.{f}")
    for f in ("id", "usuario", "nome", "artista", "duracao", "genero")
)

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""WITH q AS (
  SELECT partition, "offset", value, try(decode(value)) AS t FROM change_log
  WHERE topic = '{MUSIC_TOPIC}' AND value IS NOT NULL
), v AS (
  SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM q
), r AS (
  SELECT partition, "offset", value,
    CASE WHEN t IS NULL THEN 'not_utf8'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN COALESCE(json_type(j, '$.payload'), '') <> 'OBJECT' THEN 'no_payload'
         WHEN COALESCE(json_type(j, '$.payload.op'), '') <> 'VARCHAR'
              OR json_extract_string(j, '$.payload.op') NOT IN ('r', 'c', 'u', 'd') THEN 'no_op'
         WHEN NOT (json_type(j, '$.payload.after') IS NULL OR json_type(j, '$.payload.after') = 'NULL'
                   OR (json_type(j, '$.payload.after') = 'OBJECT' AND {_FIELDS_OK})) THEN 'bad_field'
    END AS reason
  FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL"""

GENRE_TREND_DAILY_SQL = f"""WITH {MSG_CTE}, t AS (
  SELECT {sql_long('j', '$.payload.source.ts_ms')} AS ms, {sql_str('j', '$.payload.after.genero')} AS genero FROM msg
)
SELECT CAST(to_timestamp(ms / 1000.0) AS DATE) AS day, genero, COUNT(*) AS plays
FROM t WHERE ms IS NOT NULL GROUP BY day, genero"""

UPDATE_CHURN_PER_ROW_SQL = f"""WITH {MSG_CTE}, u AS (
  SELECT DISTINCT CAST({sql_env('after.id', 'int')} AS BIGINT) AS id, {sql_env('source.lsn', 'long')} AS lsn
  FROM msg WHERE {sql_env('op')} = 'u'
), c AS (
  SELECT id, COUNT(*) AS updates FROM u WHERE id IS NOT NULL AND lsn IS NOT NULL GROUP BY id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY updates DESC, id) AS INTEGER) AS rank, id, updates
FROM c ORDER BY rank LIMIT 100"""

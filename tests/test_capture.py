"""Capture from table versions, routing, filtering, and publishing to a log table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.plans import capture as cp
from changeflow.sources.log import in_log_order
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (cp.table_snapshot, cp.TABLE_SNAPSHOT_SQL),
    (cp.change_capture, cp.CHANGE_CAPTURE_SQL),
    (cp.delete_tombstones, cp.DELETE_TOMBSTONES_SQL),
    (cp.table_filter, cp.TABLE_FILTER_SQL),
    (cp.topic_route, cp.TOPIC_ROUTE_SQL),
    (cp.change_log_replay, cp.CHANGE_LOG_REPLAY_SQL),
]

MESSAGES_SQL = f"""WITH c AS ({cp.CHANGE_CAPTURE_SQL})
SELECT id, 'r' AS op FROM music_before
UNION ALL SELECT id, op FROM c
UNION ALL SELECT id, NULL FROM c WHERE op = 'd'"""


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, plan, sql):
    assert_same_rows(rows_of(plan(spark, medium)), sql_rows(medium, sql))


def test_replay_keeps_partition_order(spark, medium):
    rows = [(r.partition, r.offset) for r in cp.change_log_replay(spark, medium).collect()]
    for p in {p for p, _ in rows}:
        offs = [o for q, o in rows if q == p]
        assert offs == sorted(offs)


def test_encode_round_trip(spark, medium):
    enc = cp.envelope_encode(spark, medium)
    back = env.parse_envelopes(enc).select("data.payload.after.*")
    music = spark.read.parquet(f"{medium}/music.parquet")
    assert_same_rows(
        rows_of(back.select(F.col("id").cast("bigint"), "usuario", "nome", "artista", "duracao", "genero")),
        rows_of(music.select("id", "usuario", "nome", "artista", "duracao", "genero")),
    )
    assert enc.select(env.key_id("key").alias("k"), "id").where("k <> id").count() == 0
    ops = env.parse_envelopes(enc, schema="payload STRUCT<op STRING, before STRING>").select("data.payload.*")
    assert ops.where("op <> 'r' OR before IS NOT NULL").count() == 0


def test_publish_laws(spark, small):
    out = cp.change_log_publish(spark, small, partitions=4).cache()
    assert_same_rows(rows_of(out.select("id", "op")), sql_rows(small, MESSAGES_SQL))
    assert out.groupBy("id").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    per = out.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.countDistinct("offset").alias("d"))
    for r in per.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
    rank = F.when(F.col("op") == "r", 0).when(F.col("op").isNull(), 2).otherwise(1)
    seq = out.withColumn("rk", rank).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("offset", "rk"))).alias("s"))
    for r in seq.collect():
        ranks = [x.rk for x in r.s]
        assert ranks == sorted(ranks)


def test_capture_job_decodes(spark, small):
    out = cp.table_capture_job(spark, small, partitions=4)
    expected = f"""WITH c AS ({cp.CHANGE_CAPTURE_SQL})
    SELECT 'musicdb-server.public.music' AS topic, id, 'r' AS op, usuario, nome, artista, duracao, genero, false FROM music_before
    UNION ALL SELECT 'musicdb-server.public.music', id, op, usuario, nome, artista, duracao, genero, false FROM c
    UNION ALL SELECT 'musicdb-server.public.music', id, NULL, NULL, NULL, NULL, NULL, NULL, true FROM c WHERE op = 'd'"""
    assert_same_rows(rows_of(out), sql_rows(small, expected))


def test_published_records_keep_the_order_of_their_partition(spark):
    rows = [("t", n % 3, offset) for offset in range(40) for n in (2, 0, 1)]
    df = spark.createDataFrame(rows[::-1], "topic string, partition int, offset long").repartition(7)
    seen = {}
    for row in in_log_order(df).withColumn("task", F.spark_partition_id()).collect():
        seen.setdefault(row.partition, []).append((row.task, row.offset))
    for records in seen.values():
        assert len({task for task, _ in records}) == 1
        assert [offset for _, offset in records] == list(range(40))

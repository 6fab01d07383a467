"""Streaming jobs: golden per-batch results, and final results against batch statements."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.operators import collection as coll
from changeflow.operators import plays
from changeflow.plans import capture, history, play_views, streams
from changeflow.plans.common import music_log
from changeflow.sources.collection import CollectionStore
from changeflow.sources.log import read_change_log, read_change_stream
from changeflow.sources.tables import VersionedTable, upsert_rows
from tests.conftest import assert_same_rows, rows_of, sql_rows
from tests.golden import ARTIST_COMPLETE, GENRE_UPDATES, USER_UPDATES, write_golden_log


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden_log(spark, tempfile.mkdtemp(prefix="run-"))


def _golden_stream(spark, folder):
    return read_change_stream(spark, folder, options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})


def test_golden_collection_views(spark, golden):
    work = tempfile.mkdtemp(prefix="run-")
    store = CollectionStore(os.path.join(work, "collection"))
    streams.run_collection_views(spark, _golden_stream(spark, golden), store, os.path.join(work, "cp"))
    docs = coll.typed_documents(store.read(spark)).collect()
    got_genre = {}
    got_user = {}
    got_artist = {}
    for d in docs:
        if d.query == "genre_counts":
            got_genre.setdefault(d.epoch, {})[d.genero] = d.plays
        elif d.query == "user_durations":
            got_user.setdefault(d.epoch, {})[d.usuario] = d.total_duration
        else:
            got_artist.setdefault(d.epoch, set()).add((d.artista, d.plays))
    assert got_genre == GENRE_UPDATES
    assert got_user == USER_UPDATES
    assert {e: set(v) for e, v in ARTIST_COMPLETE.items()} == got_artist
    assert len(docs) == 23


def test_golden_console_job_prints_and_totals(spark, golden, capsys):
    work = tempfile.mkdtemp(prefix="run-")
    views = streams.play_views(_golden_stream(spark, golden))
    streams.run_views(views, streams.print_and_keep(os.path.join(work, "results")), os.path.join(work, "cp"))
    final = {(r.view, r.group_value): (r.plays, r.total_duration) for r in streams._long_views(spark, os.path.join(work, "results")).collect()}
    assert final[("genre", "jazz")] == (2, None)
    assert final[("user", "bruno")] == (None, 510)
    assert final[("artist", None)] == (2, None)


def test_golden_restart_resumes(spark):
    log = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    store = CollectionStore(os.path.join(work, "collection"))
    cp = os.path.join(work, "cp")
    write_golden_log(spark, log, batches=(0, 1))
    streams.run_collection_views(spark, _golden_stream(spark, log), store, cp)
    write_golden_log(spark, log, batches=(2,))
    streams.run_collection_views(spark, _golden_stream(spark, log), store, cp)
    docs = coll.typed_documents(store.read(spark)).collect()
    assert {d.genero: d.plays for d in docs if d.query == "genre_counts" and d.epoch == 2} == GENRE_UPDATES[2]
    assert {d.usuario: d.total_duration for d in docs if d.query == "user_durations" and d.epoch == 2} == USER_UPDATES[2]
    assert {(d.artista, d.plays) for d in docs if d.query == "artist_ranking" and d.epoch == 2} == set(ARTIST_COMPLETE[2])
    assert len(docs) == 23


def test_scan_equals_replay(spark, small):
    assert_same_rows(rows_of(streams.change_stream_scan(spark, small)), sql_rows(small, capture.CHANGE_LOG_REPLAY_SQL))


def test_dedup_stream(spark, small):
    sql = 'SELECT DISTINCT ON (topic, partition, "offset") * FROM change_log'
    assert_same_rows(rows_of(streams.stream_dedup_messages(spark, small)), sql_rows(small, sql))


def test_console_job_final(spark, small):
    assert_same_rows(rows_of(streams.play_stats_console_job(spark, small)), sql_rows(small, play_views.PLAY_STATS_FINAL_SQL))


def test_updates_last_epoch_equals_batch(spark, small):
    g = streams.genre_counts_updates(spark, small)
    last = g.groupBy("genero").agg(F.max_by("plays", "epoch").alias("plays"))
    assert_same_rows(rows_of(last), sql_rows(small, play_views.GENRE_COUNTS_SQL))
    u = streams.user_durations_updates(spark, small)
    last = u.groupBy("usuario").agg(F.max_by("total_duration", "epoch").alias("t"))
    assert_same_rows(rows_of(last), sql_rows(small, play_views.USER_DURATIONS_SQL))


def test_ranking_history_last_epoch(spark, small):
    h = streams.artist_ranking_history(spark, small)
    last = h.where(F.col("epoch") == h.agg(F.max("epoch")).first()[0]).orderBy("position")
    assert rows_of(last.select("position", "artista", "plays")) == sql_rows(small, play_views.ARTIST_RANKING_SQL)


def test_collection_job(spark, small):
    out = streams.play_stats_collection_job(spark, small)
    assert out.groupBy("query", "epoch", "genero", "usuario", "artista").count().where("count > 1").count() == 0
    g = out.where("query = 'genre_counts'").groupBy("genero").agg(F.max_by("plays", "epoch").alias("plays"))
    assert_same_rows(rows_of(g), sql_rows(small, play_views.GENRE_COUNTS_SQL))


def test_hourly_windows(spark, small):
    assert_same_rows(rows_of(streams.hourly_genre_plays_stream(spark, small)), sql_rows(small, streams.HOURLY_GENRE_PLAYS_STREAM_SQL))


def test_sessions(spark, small):
    assert_same_rows(rows_of(streams.listening_sessions(spark, small)), sql_rows(small, streams.LISTENING_SESSIONS_SQL))


def test_decode_landing(spark, small):
    assert_same_rows(rows_of(streams.log_decode_landing_job(spark, small)), sql_rows(small, streams.LOG_DECODE_LANDING_JOB_SQL))


def test_distinct_users_estimate(spark, medium):
    est = {r.genero: r.users for r in streams.approx_distinct_users_stream(spark, medium).collect()}
    exact = dict(sql_rows(medium, streams.DISTINCT_USERS_EXACT_SQL))
    assert set(est) == set(exact)
    for g, n in exact.items():
        if n <= 100:
            assert est[g] == n
        else:
            assert abs(est[g] - n) <= 0.05 * n


def test_views_over_typed_table(spark, small):
    landed = streams.log_decode_landing_job(spark, small)
    path = tempfile.mkdtemp(prefix="run-")
    landed.write.mode("overwrite").parquet(os.path.join(path, "typed"))
    typed_stream = spark.readStream.schema(landed.schema).parquet(os.path.join(path, "typed"))
    work = tempfile.mkdtemp(prefix="run-")
    views = streams.play_views(typed_stream, decoded=True)
    streams.run_views(views, streams.keep_latest(os.path.join(work, "results")), os.path.join(work, "cp"))
    got = rows_of(streams._long_views(spark, os.path.join(work, "results")))
    assert_same_rows(got, sql_rows(small, play_views.PLAY_STATS_FINAL_SQL))


def test_results_do_not_depend_on_the_batches(spark, small):
    """The log lands in eight files, one batch each, out of time order."""
    log = spark.read.parquet(os.path.join(small, "change_log.parquet"))
    folder = tempfile.mkdtemp(prefix="run-")
    for k in range(8):
        log.where(F.pmod(F.xxhash64("offset", "value"), F.lit(8)) == k).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    work = tempfile.mkdtemp(prefix="run-")
    stream = read_change_stream(spark, f"{folder}/log", None, options={"maxFilesPerTrigger": "1"})
    streams.land_stream(streams.dedup_records(stream), f"{work}/records", f"{work}/checkpoint")
    place = ["topic", "partition", "offset"]
    landed = spark.read.parquet(f"{work}/records")
    assert landed.count() == landed.select(*place).distinct().count() == log.select(*place).distinct().count()


def test_upsert_replaces_rows_with_null_keys(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-") + "/table")
    for plays in (1, 2, 3):
        rows = [(None, "d1", plays), ("rock", "d1", plays), ("rock", None, plays)]
        upsert_rows(spark.createDataFrame(rows, "genero string, day string, plays int"), table, ["genero", "day"])
    assert sorted(r.plays for r in table.read().collect()) == [3, 3, 3]


def test_write_that_stops_half_way_loses_nothing(spark):
    target = tempfile.mkdtemp(prefix="run-") + "/table"
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "id as plays")
    upsert_rows(rows, VersionedTable(spark, target), ["id"])
    failing = spark.range(0, 200, 1, 4).selectExpr("id", "if(id = 150, raise_error('stopped'), 0L) as plays")
    with pytest.raises(Exception, match="stopped"):
        upsert_rows(failing, VersionedTable(spark, target), ["id"])
    # A writer that was ended while it moved its files leaves a folder without a mark of success.
    os.makedirs(f"{target}/version=7")
    rows.limit(1).write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version=7")
    assert_same_rows(rows_of(VersionedTable(spark, target).read()), rows_of(rows))
    upsert_rows(spark.createDataFrame([(5, 0)], "id long, plays long"), VersionedTable(spark, target), ["id"])
    found = {r.id: r.plays for r in VersionedTable(spark, target).read().collect()}
    assert found == {i: i * (i != 5) for i in range(100)}


@pytest.mark.parametrize(
    "job",
    [streams.change_stream_scan, streams.stream_dedup_messages, streams.log_decode_landing_job, history.log_table_merge_job,
     streams.hourly_genre_plays_stream],
)
def test_stopped_job_goes_on_where_it_was(spark, small, job):
    log = pq.read_table(os.path.join(small, "change_log.parquet"))
    folder, target = (tempfile.mkdtemp(prefix="run-") for _ in range(2))
    half = len(log) // 2
    for name, part in (("change_log_1", log.slice(0, half)), ("change_log_2", log.slice(half))):
        pq.write_table(part, f"{folder}/{name}.parquet")
        result = job(spark, folder, f"{target}/table")
    assert_same_rows(rows_of(result), rows_of(job(spark, small)))


def test_restarted_views_share_one_decoding(spark, golden, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    log = read_change_log(spark, golden, options={"recursiveFileLookup": "true"})
    spaced = log.withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 60))
    spaced.unionByName(spaced).write.parquet(f"{base}/change_log.parquet")
    seen, run = [], streams.run_collection_views

    def watched(spark, stream, *args, **kwargs):
        seen.append(stream.columns)
        return run(spark, stream, *args, **kwargs)

    monkeypatch.setattr(streams, "run_collection_views", watched)
    got = streams.stream_restart_resume(spark, base)
    # Both times the views get rows without a message that each of them would parse again.
    assert seen == [list(streams.PLAY_FIELDS)] * 2
    # Nothing is lost or counted twice over the restart: repeated records, messages without a row and null groups included.
    whole = plays.three_views(env.play_rows(music_log(spark, base), streams.PLAY_FIELDS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)

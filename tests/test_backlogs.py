"""Streaming jobs that work off a backlog in several batches, resume, and run until stopped.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
import subprocess
import sys
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from changeflow.operators.charts import weekly_chart
from changeflow.plans import history, streams
from changeflow.plans.collection import watch_collection
from changeflow.schemas import LOG_SCHEMA, MUSIC_TOPIC
from changeflow.sources.collection import CollectionStore
from changeflow.sources.log import rate_limited
from tests.golden import ARTIST_COMPLETE, GENRE_UPDATES, USER_UPDATES, write_golden_log

ONE_FILE = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden_log(spark, tempfile.mkdtemp(prefix="run-"))


def _change(lsn, op, row_id, genre=None, artist=None, user=None, duration=None):
    after = None if op == "d" else {"id": row_id, "usuario": user, "artista": artist, "duracao": duration, "genero": genre}
    before = {"id": row_id} if op == "d" else None
    return json.dumps({"payload": {"before": before, "after": after, "op": op, "source": {"lsn": lsn, "ts_ms": lsn}}}).encode()


def _append(spark, folder, offset, values):
    rows = [(None, v, MUSIC_TOPIC, 0, offset + i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    df.select([F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA]).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # files are taken in the order of their times


def test_a_batch_has_a_limit_unless_named():
    assert rate_limited("kafka", None).keys() == {"maxOffsetsPerTrigger"}
    assert rate_limited("parquet", {"x": "y"}) == {"maxFilesPerTrigger": "1000", "x": "y"}
    assert rate_limited("parquet", {"maxBytesPerTrigger": "1g"}) == {"maxBytesPerTrigger": "1g"}


def test_every_view_sees_each_batch(spark, golden):
    genres = streams.genre_counts_updates(spark, golden, ONE_FILE).collect()
    assert {(r.epoch, r.genero, r.plays) for r in genres} == {(e, g, n) for e, rows in GENRE_UPDATES.items() for g, n in rows.items()}
    users = streams.user_durations_updates(spark, golden, ONE_FILE).collect()
    assert {tuple(r) for r in users} == {(e, u, n) for e, rows in USER_UPDATES.items() for u, n in rows.items()}
    history_rows = streams.artist_ranking_history(spark, golden, ONE_FILE).collect()
    assert {(r.epoch, r.artista, r.plays) for r in history_rows} == {(e, *row) for e, rows in ARTIST_COMPLETE.items() for row in rows}
    docs = streams.collection_append(spark, golden, ONE_FILE).collect()
    assert len(docs) == len({r._id for r in docs}) == 23 and {r.epoch for r in docs} == {0, 1, 2}


def test_complete_views_end_with_the_same_totals(spark, golden):
    jobs = [streams.multi_view_fanout, streams.replay_rebuild, streams.play_stats_console_job]
    found = [{tuple(r) for r in job(spark, golden, options=ONE_FILE).collect()} for job in jobs]
    assert found[0] == found[1] == found[2] and ("genre", "jazz", 2, None) in found[0]
    assert {tuple(r) for r in streams.genre_counts_complete(spark, golden, ONE_FILE).collect()} == {
        (g, n) for view, g, n, _ in found[0] if view == "genre"
    }
    assert streams.change_stream_scan(spark, golden, options=ONE_FILE).count() == 9


def test_console_reports_every_batch(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-")
    values = [(None, _change(i, "c", i, f"g{i}"), MUSIC_TOPIC, 0, i, None, 0) for i in range(104)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(values, schema).select([F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA])
    df.repartitionByRange(104, "offset").write.parquet(f"{folder}/log")
    views = streams.play_views
    monkeypatch.setattr(streams, "play_views", lambda stream: views(stream)[:1])  # one view is enough
    files = len(spark.read.parquet(f"{folder}/log").inputFiles())
    got = sorted(tuple(r) for r in streams.console_sink(spark, folder, ONE_FILE).collect())
    assert files > 100 and [epoch for _, epoch, _ in got] == list(range(files)) and got[-1][2] == 104


PRINTING = """
import sys
from pyspark.sql import SparkSession
from changeflow.plans import streams
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
options = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
streams.console_sink(spark, sys.argv[1], options).collect()
"""


def test_the_console_shows_whole_cells(golden):
    ran = subprocess.run([sys.executable, "-c", PRINTING, golden], capture_output=True, text=True, timeout=300, check=True)
    tables = [block.split() for block in ran.stdout.split("Batch: ")[1:]]
    assert [block[0] for block in tables] == ["0", "1", "2"] * 3
    ranking = ran.stdout.split("Batch: 2")[-1]
    assert [line for line in ranking.splitlines() if line.startswith("|")] == [
        "|artista   |plays|", "|Banda Azul|3    |", "|Trio Céu  |3    |", "|NULL      |2    |", "|Duo Luz   |1    |"
    ]


def test_polling_shows_each_document_once(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    add = lambda ids: spark.createDataFrame([(f"{i:024x}", f'{{"n": {i}}}') for i in ids], "_id string, doc string").write.mode("append").parquet(f"{folder}/docs")
    add(range(3))
    query = watch_collection(spark, CollectionStore(f"{folder}/docs"), f"{folder}/lines", f"{folder}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
        add(range(3, 5))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(json.loads(r.value)["n"] for r in spark.read.text(f"{folder}/lines").collect()) == list(range(5))


def test_live_views_follow_rows_between_groups(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    log, target = f"{folder}/log", f"{folder}/views"
    run = lambda: {(r.view, r.group_value): r.plays if r.view != "user" else r.total_duration
                   for r in history.live_table_views_job(spark, log, target, options=ONE_FILE).collect()}
    _append(spark, log, 0, [_change(1, "c", 1, "rock", "A", "u", 5), _change(2, "c", 2, "rock", None, "u", None), _change(3, "c", 3, "pop", "B", "v", 7)])
    _append(spark, log, 3, [_change(4, "u", 1, "pop", "A", "w", 6), _change(5, "d", 3), b"junk", _change(1, "c", 1, "rock", "A", "u", 5)])
    first = {("genre", "rock"): 1, ("genre", "pop"): 1, ("artist", "A"): 1, ("artist", None): 1, ("user", "u"): None, ("user", "w"): 6}
    assert run() == first
    # An old change that comes late and a repeated one change nothing; a deleted id may come back.
    _append(spark, log, 7, [_change(3, "c", 3, "pop", "B", "v", 7), _change(4, "u", 1, "pop", "A", "w", 6), _change(9, "c", 3, "Pop", "B", "v", 1)])
    assert run() == first | {("genre", "Pop"): 1, ("artist", "B"): 1, ("user", "v"): 1}
    assert run() == first | {("genre", "Pop"): 1, ("artist", "B"): 1, ("user", "v"): 1}


def test_an_endless_run_takes_what_arrives_until_stopped(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _append(spark, f"{folder}/log", 0, [_change(1, "c", 1)])
    args = (spark, f"{folder}/log", f"{folder}/landed", None, False, ONE_FILE)
    job = threading.Thread(target=streams.change_stream_scan, args=args, daemon=True)
    job.start()

    def landed(count, deadline):
        while time.time() < deadline:
            try:
                if spark.read.parquet(f"{folder}/landed").count() == count:
                    return True
            except Exception:  # nothing landed yet
                pass
            time.sleep(0.5)
        return False

    assert landed(1, time.time() + 60)
    _append(spark, f"{folder}/log", 1, [_change(2, "c", 2), _change(3, "d", 1)])
    assert landed(3, time.time() + 60) and job.is_alive()
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive() and spark.read.parquet(f"{folder}/landed").count() == 3


def test_charts_know_the_weeks_before(spark):
    week, rows = 7 * 86_400_000, []
    monday = 4 * 86_400_000  # 1970-01-05
    for k, tracks in enumerate(["aab", "bba", "c", "aabbb"]):
        rows += [(monday + k * week + i, f"u{i}", "x", t) for i, t in enumerate(tracks)]
    rows += [(monday - 1, None, "x", "a"), (monday, "u", None, "a"), (monday, "u", "x", None)]
    got = weekly_chart(spark.createDataFrame(rows, "ms long, usuario string, artista string, nome string"), 2).collect()
    found = {(str(r.week), r.position): (r.nome, r.plays, r.listeners, r.last_position, r.peak, r.weeks) for r in got}
    assert found == {
        ("1969-12-29", 1): ("a", 1, 0, None, 1, 1),
        ("1970-01-05", 1): ("a", 2, 2, 1, 1, 2), ("1970-01-05", 2): ("b", 1, 1, None, 2, 1),
        ("1970-01-12", 1): ("b", 2, 2, 2, 1, 2), ("1970-01-12", 2): ("a", 1, 1, 1, 1, 3),
        ("1970-01-19", 1): ("c", 1, 1, None, 1, 1),
        ("1970-01-26", 1): ("b", 3, 3, None, 1, 3), ("1970-01-26", 2): ("a", 2, 2, None, 1, 4),
    }

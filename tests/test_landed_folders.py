"""Streaming jobs over a topic that landed as a folder of files. All rows are made up for the tests."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from changeflow.plans import history, streams
from changeflow.schemas import LOG_SCHEMA, MUSIC_TOPIC

#: lsn, op, then the row's id, usuario, artista, duracao and genero.
CHANGES = [(1, "c", 1, "u", "A", 5, "rock"), (2, "c", 2, "v", "B", 7, "pop"), (3, "u", 1, "u", "A", 6, "pop")]
ALL_VIEWS = {("genre", "rock", 1, None), ("genre", "pop", 2, None), ("user", "u", None, 11), ("user", "v", None, 7), ("artist", "A", 2, None), ("artist", "B", 1, None)}
JOBS = [
    (streams.approx_distinct_users_stream, "genero users", {("rock", 1), ("pop", 2)}),
    (streams.artist_ranking_complete, "position artista plays", {(1, "A", 2), (2, "B", 1)}),
    (streams.change_stream_scan, "partition offset", {(0, 0), (0, 1), (0, 2)}),
    (streams.artist_ranking_history, "epoch position artista plays", {(0, 1, "A", 2), (0, 2, "B", 1)}),
    (streams.collection_append, "query epoch", {("genre_counts", 0), ("user_durations", 0), ("artist_ranking", 0)}),
    (streams.genre_counts_complete, "genero plays", {("rock", 1), ("pop", 2)}),
    (streams.genre_counts_updates, "epoch genero plays", {(0, "rock", 1), (0, "pop", 2)}),
    (streams.hourly_genre_plays_stream, "genero plays", {("rock", 1), ("pop", 2)}),
    (history.live_table_views_job, "view group_value plays", {("genre", "pop", 2), ("artist", "A", 1), ("artist", "B", 1), ("user", "u", None), ("user", "v", None)}),
    (streams.log_decode_landing_job, "offset op after_id", {(0, "c", 1), (1, "c", 2), (2, "u", 1)}),
    (streams.listening_sessions, "usuario plays total_duration", {("u", 1, 5), ("v", 1, 7)}),
    (streams.multi_view_fanout, "view group_value plays total_duration", ALL_VIEWS),
    (history.log_table_merge_job, "id genero duracao", {(1, "pop", 6), (2, "pop", 7)}),
    (streams.play_stats_collection_job, "genero usuario artista plays total_duration", {("rock", None, None, 1, None), ("pop", None, None, 2, None), (None, "u", None, None, 11), (None, "v", None, None, 7), (None, None, "A", 2, None), (None, None, "B", 1, None)}),
    (streams.play_stats_console_job, "view group_value plays total_duration", ALL_VIEWS),
    (streams.replay_rebuild, "view group_value plays total_duration", ALL_VIEWS),
    (streams.user_durations_complete, "usuario total_duration", {("u", 11), ("v", 7)}),
    (streams.stream_dedup_messages, "partition offset", {(0, 0), (0, 1), (0, 2)}),
    (streams.user_durations_updates, "epoch usuario total_duration", {(0, "u", 11), (0, "v", 7)}),
]


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = []
    for lsn, op, *row in CHANGES:
        after = dict(zip(("id", "usuario", "artista", "duracao", "genero"), row))
        value = json.dumps({"payload": {"before": None, "after": after, "op": op, "source": {"lsn": lsn, "ts_ms": lsn}}})
        rows.append((None, value.encode(), MUSIC_TOPIC, 0, lsn - 1, None, 0))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    log = spark.createDataFrame(rows, schema).select([F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA])
    log.repartitionByRange(3, "offset").write.parquet(f"{folder}/change_log.parquet")
    return folder


@pytest.mark.parametrize("job, columns, expected", JOBS, ids=[job.__name__ for job, *_ in JOBS])
def test_reads_every_file_of_the_folder(spark, landed, job, columns, expected):
    assert {tuple(r) for r in job(spark, landed).select(*columns.split()).collect()} == expected

"""The code paths that large inputs take, forced on small made-up data.

Dense numbering switches to a distributed sort above a row count; ordered
scans split each key into buckets. Both are compared with plain windows.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.functions.ordering import with_positions
from changeflow.functions.sequence import with_previous, with_prior_max, with_running_sum


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(5)
    # made-up rows: a hot key holding half of them, ties in the value column
    data = [(("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(40)}"), i, rnd.randrange(50), rnd.randrange(-5, 9))
            for i in range(3000)]
    return spark.createDataFrame(data, "key string, pos long, v long, x long").repartition(7)


@pytest.mark.parametrize("group", [None, "key"])
def test_distributed_numbering_matches_window(spark, rows, group):
    order = [F.col("v").desc(), F.col("pos").asc()]
    got = with_positions(rows, order, group=group, start=10)
    w = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy(*order)
    want = rows.withColumn("position", F.row_number().over(w) + 9)
    cols = ["key", "pos", "position"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_numbering_result_order(spark, rows):
    got = [r.position for r in with_positions(rows, [F.col("pos")]).collect()]
    assert got == list(range(1, rows.count() + 1))


def test_bucketed_scans_match_windows(spark, rows):
    bucket = F.floor(F.col("pos") / F.lit(37))
    w = Window.partitionBy("key").orderBy("pos")
    want = rows.select(
        "key", "pos",
        F.lag("v").over(w).alias("prev_v"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    got = with_previous(rows, ["key"], "pos", ["v"], bucket)
    got = with_prior_max(got, ["key"], "pos", "x", bucket, "prior")
    got = with_running_sum(got, ["key"], "pos", "x", bucket, "run")
    cols = ["key", "pos", "prev_v", "prior", "run"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_version_history_small_buckets(spark, small):
    from changeflow.operators import history as hist
    from changeflow.plans.common import music_log
    from tests.conftest import rows_of

    changes = hist.decoded_changes(music_log(spark, small)).cache()
    assert sorted(rows_of(hist.version_history(changes, bucket=997)), key=str) == sorted(
        rows_of(hist.version_history(changes, bucket=1 << 40)), key=str
    )
    changes.unpersist()


def test_sessions_small_buckets(spark):
    from changeflow.operators.sessions import sessions
    from tests.conftest import rows_of

    rnd = random.Random(3)
    # made-up plays: one busy user and a few others, gaps around the 30-minute limit
    data = []
    for u in ["busy"] * 400 + [f"u{i}" for i in range(60)]:
        data.append((u, rnd.randrange(0, 10 * 86400000), rnd.randrange(10**6), rnd.choice([None, 120, 200])))
    for u, base in (("edge", 0),):
        for k in range(5):
            data.append((u, base + k * 1800000, k, 100))  # exactly 30 minutes apart: one session
    df = spark.createDataFrame(data, "usuario string, ms long, seq long, duracao int")
    hourly = rows_of(sessions(df, bucket_ms=3600000))
    daily = rows_of(sessions(df))
    assert sorted(hourly, key=str) == sorted(daily, key=str)
    assert [r for r in daily if r[0] == "edge"][0][3] == 5


def test_jaccard_many_lists(spark, medium):
    from changeflow.operators import graph
    from tests.conftest import rows_of

    music = spark.read.parquet(f"{medium}/music.parquet").select("usuario", "artista")
    one = rows_of(graph.jaccard_neighbours(music))
    many = rows_of(graph.jaccard_neighbours(music, list_size=4))
    assert sorted(many) == sorted(one)


def test_graph_bucketed_edges(spark, small):
    from changeflow.operators import graph

    music = spark.read.parquet(f"{small}/music.parquet").select("usuario", "artista")
    plain = {r.artista: r.pagerank for r in graph.pagerank(music, steps=5).collect()}
    buck = {r.artista: r.pagerank for r in graph.pagerank(music, steps=5, bucket_edges=0).collect()}
    assert plain.keys() == buck.keys() and all(abs(plain[a] - buck[a]) < 1e-12 for a in plain)


def test_components_follow_a_long_path(spark):
    from changeflow.operators import graph

    links = [(f"u{i:03}", f"a{j:03}") for i in range(130) for j in (i, i + 1)]
    rows = [*links, (None, "alone"), ("single", None)]
    found = graph.components(spark.createDataFrame(rows, "usuario string, artista string")).collect()
    assert {(r.component, r.component_size) for r in found} == {("a:a000", 261), ("a:alone", 1), ("u:single", 1)}


def test_pairs_are_counted_by_plain_numbers(spark):
    from changeflow.operators import graph

    # made-up artists 1 to 3 with 2, 3 and 1 listeners
    edges = spark.createDataFrame([("u", 1, 2), ("u", 2, 3), ("v", 1, 2), ("v", 2, 3), ("w", 2, 3), ("v", 3, 1)], "u string, idx long, la long")
    pairs = graph.shared_listeners(edges).select("x", "y", "shared", "listeners")
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 2, 5), (1, 3, 1, 3), (2, 3, 1, 4)}


def test_tasks_follow_from_the_pairs_and_busy_users_share_them(spark, monkeypatch):
    from changeflow.operators import graph

    monkeypatch.setattr(graph, "TASK_PAIRS", 50)
    # made-up edges: three users with 40 artists each, and one with 2
    edges = spark.createDataFrame([(u, i, 3) for u in "abc" for i in range(40)] + [("d", 1, 3), ("d", 2, 3)], "u string, idx long, la long")
    lists, tasks = graph._lists(edges, 10)
    assert tasks >= 3 * 40 * 40 / 2 / 50
    numbers = {}
    for row in lists.where("u <> 'd'").collect():
        for artist in row.found:
            numbers.setdefault(artist.idx, set()).add(row.list)
    assert len(numbers) == 40 and all(len(found) == 1 for found in numbers.values())
    pairs = {(r.x, r.y): (r.shared, r.listeners) for r in graph.shared_listeners(edges, 10).collect()}
    assert pairs == {(x, y): (4 if (x, y) == (1, 2) else 3, 6) for y in range(40) for x in range(y)}


def test_neighbours_pass_over_nulls_repeats_and_empty_tables(spark):
    from changeflow.operators import graph

    # made-up plays
    rows = [("u", "a"), ("u", "a"), ("u", ""), ("v", "a"), ("v", ""), ("v", "b"), (None, "a"), (None, "b"), ("w", None), ("x", "c")]
    table = spark.createDataFrame(rows, "usuario string, artista string")
    expected = {("", 1, "a", 2, 1.0), ("", 2, "b", 1, 0.5), ("a", 1, "", 2, 1.0), ("a", 2, "b", 1, 0.5), ("b", 1, "", 1, 0.5), ("b", 2, "a", 1, 0.5)}
    assert {tuple(r) for r in graph.jaccard_neighbours(table).collect()} == expected
    assert {tuple(r) for r in graph.jaccard_neighbours(table, list_size=1).collect()} == expected
    assert graph.jaccard_neighbours(table.limit(0)).count() == 0

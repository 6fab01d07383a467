"""Physical plan properties that matter at scale, read from ``explain``."""

from __future__ import annotations

import contextlib
import io
import re

from changeflow.plans import history, play_views


def _plan(df) -> str:
    # plans read from a cached copy when another test cached the same frame
    df.sparkSession.catalog.clearCache()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_topic_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(play_views.genre_counts(spark, small))
    assert "EqualTo(topic,musicdb-server.public.music)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["topic", "value"]


def test_partial_aggregation_before_shuffle(spark, small):
    plan = _plan(play_views.artist_counts(spark, small))
    assert plan.index("partial_count") < plan.rindex("hashpartitioning(artista")


def test_each_message_parsed_once(spark, small):
    # filters on parsed fields must not copy the parse next to the scan
    plan = _plan(history.table_state_as_of(spark, small))
    assert plan.count("from_json(") == 1

"""Play views over the landed change log, checked against SQL statements of the result."""

from __future__ import annotations

import pytest

from changeflow.plans import play_views as pv
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (pv.genre_counts, pv.GENRE_COUNTS_SQL),
    (pv.user_durations, pv.USER_DURATIONS_SQL),
    (pv.artist_counts, pv.ARTIST_COUNTS_SQL),
    (pv.user_genre_durations, pv.USER_GENRE_DURATIONS_SQL),
    (pv.artist_listener_counts, pv.ARTIST_LISTENER_COUNTS_SQL),
    (pv.after_image, pv.AFTER_IMAGE_SQL),
    (pv.envelope_parse, pv.ENVELOPE_PARSE_SQL),
    (pv.value_decode, pv.VALUE_DECODE_SQL),
    (pv.play_stats_final, pv.PLAY_STATS_FINAL_SQL),
    (pv.exactly_once_play_stats, pv.EXACTLY_ONCE_PLAY_STATS_SQL),
    (pv.genre_counts_current, pv.GENRE_COUNTS_CURRENT_SQL),
    (pv.user_durations_current, pv.USER_DURATIONS_CURRENT_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, plan, sql):
    assert_same_rows(rows_of(plan(spark, medium)), sql_rows(medium, sql))


@pytest.mark.parametrize("plan,sql", [(pv.artist_ranking, pv.ARTIST_RANKING_SQL), (pv.artist_top20, pv.ARTIST_TOP20_SQL)])
def test_ranking_order(spark, medium, plan, sql):
    assert rows_of(plan(spark, medium)) == sql_rows(medium, sql)


def test_counts_add_up(spark, medium):
    total = pv.music_log(spark, medium).count()
    for plan in (pv.genre_counts, pv.artist_counts):
        assert sum(r.plays for r in plan(spark, medium).collect()) == total

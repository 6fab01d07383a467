"""Approximate aggregates checked against exact answers within their error bounds."""

from __future__ import annotations

import math

from changeflow.plans import play_views, sketches
from changeflow.plans.common import PLAYS_CTE
from tests.conftest import sql_rows


def test_distinct_listeners_within_bound(spark, medium):
    est = {r.genero: r.users for r in sketches.approx_distinct_listeners_per_genre(spark, medium).collect()}
    exact = dict(sql_rows(medium, f"WITH {PLAYS_CTE} SELECT genero, COUNT(DISTINCT usuario) FROM plays GROUP BY genero"))
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert (est[g] == 0) if n == 0 else abs(est[g] - n) <= 0.05 * n


def test_quantile_positions(spark, medium):
    got = {r.genero: r for r in sketches.approx_duration_quantiles(spark, medium).collect()}
    values = {}
    for g, d in sql_rows(medium, "SELECT genero, duracao FROM music WHERE duracao IS NOT NULL"):
        values.setdefault(g, []).append(d)
    assert set(got) == set(values)
    for g, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert v in vs[lo - 1 : hi], (g, q, v)


def test_heavy_hitters_bounds(spark, medium):
    got = {r.artista: r.plays for r in sketches.approx_top_artists(spark, medium).collect()}
    exact = dict(sql_rows(medium, play_views.ARTIST_COUNTS_SQL))
    m = sum(exact.values())
    for a, n in exact.items():
        if a is None:
            continue
        if n >= 0.01 * m:
            assert a in got
        if n < 0.009 * m:
            assert a not in got
    for a, est in got.items():
        assert abs(est - exact[a]) <= 0.001 * m

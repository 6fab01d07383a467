"""Graph results against brute-force computations on the same rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from changeflow.plans import graph as gp
from tests.conftest import rows_of


def _edges(spark, base):
    rows = spark.read.parquet(f"{base}/music.parquet").select("usuario", "artista").collect()
    return rows, {(r.usuario, r.artista) for r in rows if r.usuario is not None and r.artista is not None}


def test_components_union_find(spark, small):
    rows, edges = _edges(spark, small)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.usuario is not None:
            find("u:" + r.usuario)
        if r.artista is not None:
            find("a:" + r.artista)
    for u, a in edges:
        x, y = find("u:" + u), find("a:" + a)
        if x != y:
            parent[max(x, y)] = min(x, y)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    expected = set()
    for ns in members.values():
        root = min(ns)
        for n in ns:
            expected.add(("user" if n.startswith("u:") else "artist", n[2:], root, len(ns)))
    assert set(rows_of(gp.listener_artist_components(spark, small))) == expected


def test_pagerank_dense(spark, small):
    _, edges = _edges(spark, small)
    artists = sorted({a for _, a in edges})
    idx = {a: i for i, a in enumerate(artists)}
    users = defaultdict(set)
    for u, a in edges:
        users[a].add(u)
    n = len(artists)
    w = np.zeros((n, n))
    for a in artists:
        for b in artists:
            if a != b:
                w[idx[a], idx[b]] = len(users[a] & users[b])
    wsum = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        flow = np.zeros(n)
        for i in range(n):
            if wsum[i] > 0:
                flow += r[i] * w[i] / wsum[i]
        dangling = r[wsum == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.artista: r.pagerank for r in gp.artist_pagerank(spark, small).collect()}
    assert set(got) == set(artists)
    for a in artists:
        assert abs(got[a] - r[idx[a]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_similar_artists_brute_force(spark, medium):
    _, edges = _edges(spark, medium)
    users = defaultdict(set)
    for u, a in edges:
        users[a].add(u)
    by_user = defaultdict(set)
    for u, a in edges:
        by_user[u].add(a)
    expected = []
    for a in users:
        cands = set().union(*(by_user[u] for u in users[a])) - {a}
        scored = []
        for b in cands:
            s = len(users[a] & users[b])
            scored.append((-(s / len(users[a] | users[b])), -s, b, s))
        scored.sort()
        for rank, (nj, _, b, s) in enumerate(scored[:10], start=1):
            expected.append((a, rank, b, s, round(-nj, 6)))
    got = rows_of(gp.similar_artists(spark, medium))
    assert sorted(got) == sorted(expected)

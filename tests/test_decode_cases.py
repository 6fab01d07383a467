"""Decoding of unusual messages: each gives exactly one row, bad parts null."""

from __future__ import annotations

from changeflow.functions import envelope as env
from changeflow.plans import play_views
from changeflow.schemas import LOG_SCHEMA, MUSIC_TOPIC

# made-up message values, one per case, with the fields each must yield
CASES = [
    ("oops", {}),
    ('{"payload":{"after":{"id":1,"genero":"rock"', {}),
    ('{"after":{"id":1,"genero":"rock"}}', {}),
    ('[{"payload":{"after":{"id":1}}}]', {}),
    ('{"payload":{"after":{"id":1,"duracao":"12","genero":"rock"}}}', {"id": 1, "genero": "rock"}),
    ('{"payload":{"after":{"id":1,"duracao":1.5}}}', {"id": 1}),
    ('{"payload":{"after":{"id":1,"duracao":3000000000}}}', {"id": 1}),
    ('{"payload":{"after":{"id":1,"duracao":-5}}}', {"id": 1, "duracao": -5}),
    ('{"payload":{"after":{"id":1,"genero":7}}}', {"id": 1, "genero": "7"}),
    ('{"payload":{"after":{"id":1,"Genero":"rock"}}}', {"id": 1}),
    ('{"payload":{"after":{"id":1,"album":"x"}}}', {"id": 1}),
    ('{"payload":{"before":{"id":3},"after":null,"op":"d"}}', {}),
    (None, {}),
]
FIELDS = ("id", "usuario", "nome", "artista", "duracao", "genero")


def test_malformed_cases(spark):
    rows = [(None, v.encode() if v is not None else None, MUSIC_TOPIC, 0, i, None, 0) for i, (v, _) in enumerate(CASES)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.offset: r for r in env.play_rows(log, keep=("offset",)).collect()}
    assert len(got) == len(CASES)
    for i, (_, expected) in enumerate(CASES):
        assert {f: got[i][f] for f in FIELDS} == {f: expected.get(f) for f in FIELDS}, CASES[i][0]


def test_invalid_utf8_is_unreadable(spark):
    # made-up value with a broken byte sequence inside a string
    bad = b'{"payload":{"after":{"id":1,"genero":"ro\xc3ck"}}}'
    log = spark.createDataFrame([(None, bad, MUSIC_TOPIC, 0, 0, None, 0)], LOG_SCHEMA)
    row = env.play_rows(log).first()
    assert all(row[f] is None for f in FIELDS)


def test_counts_are_events(spark, small):
    genres = {r.genero: r.plays for r in play_views.genre_counts(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/change_log.parquet").where(f"topic = '{MUSIC_TOPIC}'").count()
    assert sum(genres.values()) == rows and genres[None] > 0

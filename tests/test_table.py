"""Table contract checks, serial ids and the bulk load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeflow.operators import table as tb
from changeflow.plans import table as tp
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (tp.table_conform, tp.TABLE_CONFORM_SQL),
    (tp.serial_insert, tp.SERIAL_INSERT_SQL),
    (tp.play_bulk_load_job, tp.PLAY_BULK_LOAD_JOB_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, plan, sql):
    assert_same_rows(rows_of(plan(spark, medium)), sql_rows(medium, sql))


def test_duration_rules(spark):
    # made-up duration texts covering each rule
    vals = [("12", 12, True), (" 7 ", 7, True), ("+5", 5, True), ("-3", -3, True), ("", None, True),
            (None, None, True), ("4:27", None, False), ("1.5", None, False), ("abc", None, False),
            ("2147483648", None, False), ("-2147483648", -2147483648, True)]
    df = spark.createDataFrame([(v,) for v, _, _ in vals], "d string")
    got = df.select(tb.duration_int(F.col("d")).alias("i"), tb.duration_ok(F.col("d")).alias("ok")).collect()
    assert [(r.i, r.ok) for r in got] == [(i, ok) for _, i, ok in vals]


def test_bulk_load_ids_unique_and_above(spark, medium):
    out = tp.play_bulk_load_job(spark, medium)
    ids = [r.id for r in out.where("reason IS NULL").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert out.select("request_id").distinct().count() == out.count()


def test_rows_are_appended_to_the_named_table(spark, small, tmp_path):
    target, quarantine = str(tmp_path / "music"), str(tmp_path / "rejected")
    numbered = tp.serial_insert(spark, small, target=target).count()
    loaded = tp.play_bulk_load_job(spark, small, target, quarantine)
    accepted = loaded.where("reason is null").count()
    stored = spark.read.parquet(target)
    assert stored.columns == ["id", "usuario", "nome", "artista", "duracao", "genero"]
    assert stored.count() == numbered + accepted
    assert spark.read.parquet(quarantine).count() == loaded.count() - accepted > 0

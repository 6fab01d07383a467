"""Table state rebuilt from the change log."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changeflow.operators import history as hist
from changeflow.plans import history as hp
from changeflow.plans.common import music_log
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (hp.row_version_history, hp.ROW_VERSION_HISTORY_SQL),
    (hp.table_state_as_of, hp.TABLE_STATE_AS_OF_SQL),
    (hp.log_table_merge_job, hp.LOG_TABLE_MERGE_JOB_SQL),
    (hp.log_verification_job, hp.LOG_VERIFICATION_JOB_SQL),
    (hp.log_repair_job, hp.LOG_REPAIR_JOB_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, plan, sql):
    assert_same_rows(rows_of(plan(spark, medium)), sql_rows(medium, sql))


def test_merge_in_increments_equals_one_run(spark, small):
    changes = hist.decoded_changes(music_log(spark, small)).cache()
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "state")
    # three increments by offset, applied newest first, plus one applied twice
    for lo, hi in ((600, 10**9), (0, 300), (300, 600), (0, 300)):
        hist.merge_changes(changes.where((F.col("offset") >= lo) & (F.col("offset") < hi)), target)
    once = hist.present_rows(hist.latest_changes(changes))
    assert_same_rows(rows_of(hist.read_state(spark, target)), rows_of(once))
    changes.unpersist()


def test_reconcile_counts_surplus(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, v string")
    out = rows_of(hist.reconcile(a, b, ["id", "v"]))
    assert sorted(out, key=str) == sorted([(1, "x", "missing", 1), (3, "y", "extra", 1)], key=str)


def test_mended_log_gives_the_table(spark, small):
    """Appended to the log, the messages make its replay equal the table, and nothing is left to mend."""
    base = tempfile.mkdtemp(prefix="run-")
    log = spark.read.parquet(f"{small}/change_log.parquet")
    lossy = log.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(3)) > 0)  # a third of the messages is lost
    lossy.write.parquet(f"{base}/change_log.parquet")
    music = spark.read.parquet(f"{small}/music.parquet").where("id % 5 > 0")  # and rows that only the log knows
    music.write.parquet(f"{base}/music.parquet")
    before = {(r.partition, r.offset) for r in lossy.where("topic like '%.music'").collect()}

    sent = rows_of(hp.log_repair_job(spark, base, f"{base}/change_log.parquet"))
    ops = [row[1] for row in sent]
    assert ops.count("r") > 0 and ops.count("d") == ops.count(None) > 0
    mended = music_log(spark, base)
    state = hist.present_rows(hist.latest_changes(hist.decoded_changes(mended)))
    assert_same_rows(rows_of(state), rows_of(music.select(*state.columns)))
    assert rows_of(hp.log_repair_job(spark, base)) == []

    places = {(r.partition, r.offset): r for r in mended.collect()}
    added = places.keys() - before
    assert len(added) == len(sent)
    for partition, offset in added:
        assert offset > max((o for p, o in before if p == partition), default=-1)
        if places[partition, offset].value is None:
            assert places[partition, offset - 1].key == places[partition, offset].key


def test_merged_copy_is_a_plain_table(spark, small):
    target = tempfile.mkdtemp(prefix="run-") + "/copy"
    found = rows_of(hp.log_table_merge_job(spark, small, target, publish_every=1))
    newest = max(os.listdir(target), key=lambda name: int(name.removeprefix("version=")))
    assert_same_rows(rows_of(spark.read.parquet(f"{target}/{newest}")), found)

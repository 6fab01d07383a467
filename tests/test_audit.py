"""Log audits checked against SQL statements of their results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from changeflow.plans import audit as au
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    (au.change_op_counts, au.CHANGE_OP_COUNTS_SQL),
    (au.log_offset_audit, au.LOG_OFFSET_AUDIT_SQL),
    (au.duplicate_delivery_report, au.DUPLICATE_DELIVERY_REPORT_SQL),
    (au.capture_delay_stats, au.CAPTURE_DELAY_STATS_SQL),
    (au.late_record_report, au.LATE_RECORD_REPORT_SQL),
    (au.key_order_violations, au.KEY_ORDER_VIOLATIONS_SQL),
    (au.malformed_message_quarantine, au.MALFORMED_MESSAGE_QUARANTINE_SQL),
    (au.genre_trend_daily, au.GENRE_TREND_DAILY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, plan, sql):
    assert_same_rows(rows_of(plan(spark, medium)), sql_rows(medium, sql))


def test_update_churn_order(spark, medium):
    assert rows_of(au.update_churn_per_row(spark, medium)) == sql_rows(medium, au.UPDATE_CHURN_PER_ROW_SQL)


def test_quarantine_does_not_sort_whole_messages(spark, small, monkeypatch):
    key, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(int(spark.conf.get(key))), write(*a, **k)))
    au.malformed_message_quarantine(spark, small)
    # A folder for each outcome stays open; with fewer, tasks sort their rows by outcome.
    assert seen == [2] and spark.conf.get(key) == before

"""Listening sessions: a user's plays split where they pause for more than a gap.

Sessionization is a lag and a running count per user in commit-time order.
Both run as bucketed scans (one bucket per day of a user's plays), so a
shared account with a large share of all plays is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


GAP_MS = 30 * 60 * 1000
DAY_MS = 86400000


def sessions(plays: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = DAY_MS) -> DataFrame:
    """Sessions from plays (``usuario``, ``ms`` commit time, ``seq`` tie-break, ``duracao``).

    A session starts at a user's first play and whenever the gap to the
    previous play exceeds ``gap_ms``. Returns ``usuario, session_start,
    session_end, plays, total_duration``.

    One window pass per (user, day) flags session starts inside the day and
    numbers them; a per-day table (one row per user and day) decides whether
    each day's first play starts a session and how many sessions began on
    earlier days.
    """
    p = plays.withColumn("_b", F.floor(F.col("ms") / F.lit(bucket_ms)))
    w = Window.partitionBy("usuario", "_b").orderBy("ms", "seq")
    inner = (F.col("ms") - F.lag("ms").over(w) > F.lit(gap_ms)).cast("long")
    p = p.withColumns({"_rn": F.row_number().over(w), "_inner": F.coalesce(inner, F.lit(0))})
    p = p.withColumn("_run", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = p.groupBy("usuario", "_b").agg(
        F.min("ms").alias("_first"), F.max("ms").alias("_last"), F.sum("_inner").alias("_n")
    )
    wb = Window.partitionBy("usuario").orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    opens = (prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_ms))).cast("long")
    per = per.withColumn("_opens", opens)
    carry = per.select(
        "usuario",
        "_b",
        "_opens",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_n")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    numbered = p.join(carry, ["usuario", "_b"]).withColumn(
        "session_no", F.col("_before") + F.col("_opens") + F.col("_run")
    )
    return numbered.groupBy("usuario", "session_no").agg(
        F.timestamp_millis(F.min("ms")).alias("session_start"),
        F.timestamp_millis(F.max("ms")).alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("duracao").cast("bigint").alias("total_duration"),
    ).drop("session_no")

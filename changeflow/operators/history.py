"""Table state from the change log: versions, point-in-time state, merge, verification.

A change's position in the database log (``source.lsn``) orders changes of
one row; the log offset breaks ties. "Latest change per id" is a ``max_by``
aggregate, so Spark reduces each task's rows before the shuffle and a row
changed very often does not concentrate in one task.

The current-state copy of the table is a Parquet table to which each batch adds the
latest change of every id it touches; reading it keeps the latest per id. A merge
costs the size of its batch and never rewrites stored rows, so no crash can lose them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.schemas import VALUE_FIELDS

CHANGE_OPS = ("r", "c", "u", "d")
# lsn range per bucket of the per-row ordered scans
LSN_BUCKET = 1 << 30


def decoded_changes(log: DataFrame, with_offset: bool = True, any_op: bool = False) -> DataFrame:
    """Envelopes (wrapped or bare) with a change op, or with ``any_op`` all messages, typed.

    Columns: ``partition, offset, id, op, lsn, ms`` and the five after-image
    fields. ``id`` is the after-image id, or the before-image id of a delete.
    """
    fields = {
        "op": "op",
        "lsn": "source.lsn",
        "ms": "source.ts_ms",
        "after_id": "after.id",
        "before_id": "before.id",
        **{f: f"after.{f}" for f in VALUE_FIELDS},
    }
    parsed = env.with_envelope(log, fields)
    keep = ["partition", "offset"] if with_offset else []
    return (parsed if any_op else parsed.where(F.col("op").isin(*CHANGE_OPS))).select(
        *keep,
        env.change_id(F.col("op"), F.col("after_id"), F.col("before_id")).alias("id"),
        "op",
        "lsn",
        "ms",
        *VALUE_FIELDS,
    )


def _position() -> Column:
    # later log position wins; nulls lose to any value
    return F.struct(
        F.coalesce(F.col("lsn"), F.lit(-(1 << 62))).alias("l"),
        F.col("offset").alias("o"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per id, the change with the greatest lsn (ties: greatest offset)."""
    keyed = changes.where(F.col("id").isNotNull())
    latest = keyed.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in keyed.columns if c != "id"]), _position()).alias("c")
    )
    return latest.select("id", "c.*")


def present_rows(latest: DataFrame) -> DataFrame:
    """The table rows implied by latest changes: r/c/u give the after-image; d none."""
    return latest.where(F.col("op") != "d").select(
        F.col("id").cast("bigint").alias("id"), *VALUE_FIELDS
    )


def state_as_of(changes: DataFrame, as_of_ms: int) -> DataFrame:
    """The table at an instant: changes committed at or before it, latest per id."""
    upto = changes.where(F.col("lsn").isNotNull() & (F.col("ms") <= F.lit(as_of_ms)))
    return present_rows(latest_changes(upto))


def version_history(changes: DataFrame, bucket: int = LSN_BUCKET) -> DataFrame:
    """One row per r/c/u change with its version number and validity interval.

    One window pass per (id, lsn bucket) drops repeats of an (id, lsn), finds
    each change's successor and counts versions; a per-bucket table (one row
    per id and bucket) carries the successor and the count across bucket
    borders. A row changed very often is spread over many buckets.
    """
    ch = (
        changes.where(F.col("lsn").isNotNull() & F.col("id").isNotNull())
        .select("id", "lsn", "offset", "op", "ms", *VALUE_FIELDS)
        .withColumn("_b", F.floor(F.col("lsn") / F.lit(bucket)))
    )
    w = Window.partitionBy("id", "_b").orderBy("lsn", "offset")
    # repeats of one (id, lsn) are neighbours in this order: keep the first
    ch = ch.withColumn("_prev_lsn", F.lag("lsn").over(w))
    ch = ch.where(F.col("_prev_lsn").isNull() | (F.col("_prev_lsn") != F.col("lsn")))
    ch = ch.withColumn("_v", (F.col("op") != "d").cast("long")).withColumns(
        {
            "_next_lsn": F.lead("lsn").over(w),
            "next_ms": F.lead("ms").over(w),
            "next_op": F.lead("op").over(w),
            "_run": F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    per = ch.groupBy("id", "_b").agg(
        F.min_by(F.struct("ms", "op"), "lsn").alias("_first"), F.sum("_v").alias("_nv")
    )
    wb = Window.partitionBy("id").orderBy("_b")
    carry = per.select(
        "id",
        "_b",
        F.lead("_first").over(wb).alias("_after"),
        F.coalesce(F.sum("_nv").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = ch.join(carry, ["id", "_b"])
    last = F.col("_next_lsn").isNull()
    next_ms = F.when(last, F.col("_after.ms")).otherwise(F.col("next_ms"))
    next_op = F.when(last, F.col("_after.op")).otherwise(F.col("next_op"))
    return out.where(F.col("op") != "d").select(
        F.col("id").cast("bigint").alias("id"),
        (F.col("_run") + F.col("_before")).cast("int").alias("version"),
        "op",
        F.timestamp_millis("ms").alias("valid_from"),
        F.timestamp_millis(next_ms).alias("valid_to"),
        F.coalesce(next_op == "d", F.lit(False)).alias("deleted"),
        *VALUE_FIELDS,
    )


def reconcile(expected: DataFrame, observed: DataFrame, cols) -> DataFrame:
    """Multiset difference of two tables: rows surplus on either side.

    One aggregation over a signed union (+1 expected, -1 observed); nulls are
    compared as values. ``status`` is 'missing' when a row is more frequent in
    ``expected``, 'extra' when more frequent in ``observed``; ``n`` is the surplus.
    """
    signed = expected.select(*cols, F.lit(1).alias("_s")).unionByName(
        observed.select(*cols, F.lit(-1).alias("_s"))
    )
    diff = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_d") > 0, "missing").otherwise("extra").alias("status"),
        F.abs("_d").cast("bigint").alias("n"),
    )


# --- current-state copy of the table, kept by merging batches of changes -------


STATE_COLUMNS = ("id", "op", "lsn", "offset", *VALUE_FIELDS)


def merge_changes(changes: DataFrame, target: str) -> None:
    """Adds a batch of decoded changes to the state table at ``target``.

    Per id the change with the greatest (lsn, offset) wins when the table is read,
    so re-applying a batch, applying batches out of order or applying redelivered
    records leaves the same state. Deletes are kept (op 'd'), so an older change
    cannot bring a row back.
    """
    latest_changes(changes).select(*STATE_COLUMNS).write.mode("append").parquet(target)


def compact_state(spark: SparkSession, source: str, target: str) -> None:
    """Writes the state table at ``source`` to a new one with a single change per id.

    The old table stays whole until its owner points the merge to the new one.
    """
    latest_changes(spark.read.parquet(source)).select(*STATE_COLUMNS).write.parquet(target)


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The table rows held by a state table (deleted ids excluded)."""
    return present_rows(latest_changes(spark.read.parquet(target)))

"""Ordered scans per key that stay distributed when one key is huge.

``Window.partitionBy(key).orderBy(pos)`` puts each key's whole history in one
task; with a hot key (one user or artist holding a large share of all rows)
that task is the job. These helpers split every key's history into buckets of
its ordering column, run the window inside each (key, bucket), and carry the
value across bucket borders through a per-bucket summary table that has one
row per non-empty bucket. The summary join is planned by Spark (AQE turns it
into a broadcast when its measured size is small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _cols(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prev_<col>``: the value on the row just before, per ``keys`` in ``order``.

    ``bucket`` is a coarse, monotone function of ``order`` (for example an
    offset divided by a million, or a day). Ties in ``order`` take an arbitrary
    but consistent order.
    """
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    inner = b.withColumn("_rn", F.row_number().over(w)).withColumns(
        {prefix + c: F.lag(c).over(w) for c in cols}
    )
    last = b.groupBy(*keys, _B).agg(F.max_by(F.struct(*cols), F.struct(*_cols(order))).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, _B], "left")
    first = F.col("_rn") == 1
    return joined.withColumns(
        {prefix + c: F.when(first, F.col("_carry").getField(c)).otherwise(F.col(prefix + c)) for c in cols}
    ).drop("_rn", "_carry", _B)


def with_prior_max(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], col: str, bucket: Column, out: str
) -> DataFrame:
    """Adds ``out``: the greatest ``col`` on rows strictly before, per ``keys``."""
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_in", F.max(col).over(w))
    per = b.groupBy(*keys, _B).agg(F.max(col).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, _B, F.max("_m").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry", _B)


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], col: str, bucket: Column, out: str
) -> DataFrame:
    """Adds ``out``: the sum of ``col`` over rows up to and including this one, per ``keys``."""
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_in", F.sum(col).over(w))
    per = b.groupBy(*keys, _B).agg(F.sum(col).alias("_s"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, _B, F.coalesce(F.sum("_s").over(wb), F.lit(0)).alias("_carry"))
    joined = inner.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.col("_in") + F.col("_carry")).drop("_in", "_carry", _B)

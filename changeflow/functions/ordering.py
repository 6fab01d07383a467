"""Dense positions over a global order, computed without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned and sorted by Spark, each partition numbers its
own rows in one Arrow pass, and the partition sizes (one row per partition,
a bounded broadcast) turn local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import materialize


def _local_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # rows arrive in sort order; number them per group within this partition
    seen: dict = {}
    for pdf in batches:
        groups = pdf["_grp"]
        local = groups.groupby(groups, sort=False, dropna=False).cumcount().to_numpy(dtype="int64")
        start = groups.map(seen).fillna(0).to_numpy(dtype="int64")
        pdf["_idx"] = start + local
        for g, n in groups.value_counts(dropna=False).items():
            seen[g] = seen.get(g, 0) + int(n)
        yield pdf


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "position",
    group: str | None = None,
    start: int = 1,
    sort_result: bool = True,
) -> DataFrame:
    """Adds ``out`` = start, start+1, ... following ``order``, restarting per
    value of ``group`` when given; ties keep an arbitrary but fixed order.

    The rows are sorted by range over the cluster and numbered within each range;
    that numbering is written once to the shared folder, so that the two passes
    (range sizes and numbering) read the same one.
    """
    grp = F.col(group) if group else F.lit(0)
    keyed = df.withColumn("_grp", grp)
    sort_cols = ([F.col("_grp")] if group else []) + list(order)
    schema = T.StructType(
        list(keyed.schema.fields)
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_idx", T.LongType())]
    )
    indexed = materialize(
        keyed.orderBy(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .mapInPandas(_local_index, schema),
        "positions",
    )
    sizes = indexed.groupBy("_grp", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_grp",
        "_pid",
        (F.sum("_n").over(Window.partitionBy("_grp").orderBy("_pid")) - F.col("_n")).alias("_base"),
    )
    # one row per (group, sort partition). Groups are contiguous in the sort, so
    # this table has at most (groups + partitions) rows; callers group by a
    # small domain (topic partitions, batch numbers)
    numbered = indexed.join(F.broadcast(offsets), ["_grp", "_pid"]).withColumn(
        out, (F.col("_base") + F.col("_idx") + start).cast("bigint")
    )
    numbered = numbered.drop("_grp", "_pid", "_idx", "_base")
    if not sort_result:
        return numbered
    return numbered.orderBy(*([F.col(group)] if group else []), out)


def top_positions(df: DataFrame, order: Sequence[Column], k: int, out: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with positions 1..k (a top-k, not a full sort)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # at most k rows reach this window
    return head.withColumn(out, F.row_number().over(w).cast("bigint")).orderBy(out)

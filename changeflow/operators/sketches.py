"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters.

Spark has mergeable sketches for distinct counts (HLL) and quantiles
(Greenwald-Khanna in ``percentile_approx``). It has none for heavy hitters, so
those use Misra-Gries summaries: each partition keeps at most ``k`` counters
in one Arrow pass, and the per-partition summaries (at most ``k`` rows each)
are merged by a plain aggregation. Merged Misra-Gries summaries undercount any
item by at most ``M / (k + 1)`` for ``M`` input rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.sketches import approx_distinct

# Rank error of the quantile sketch: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000


def distinct_per_group(rows: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group``."""
    return rows.groupBy(group).agg(approx_distinct(F.col(value)).alias(out))


def quantiles_per_group(rows: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact group size and approximate quantiles of ``value`` per ``group``."""
    pct = F.percentile_approx(value, list(qs), QUANTILE_ACCURACY)
    agg = rows.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_q")
    )
    names = [f"p{round(q * 100)}" for q in qs]
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(k: int, col: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for pdf in batches:
            for item, n in pdf[col].value_counts(dropna=True).items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from all and drop the non-positive
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {i: c - cut for i, c in counters.items() if c > cut}
        yield pd.DataFrame(list(counters.items()), columns=["item", "count"])

    return summarize


def heavy_hitters(rows: DataFrame, col: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Items holding at least ``share`` of all rows, with estimated counts.

    Every item with a true share >= ``share`` is reported; estimates are at
    most ``M / (k + 1)`` below the truth, and an item is reported only when
    its estimate is within that margin of the threshold.
    """
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])
    # the row count needs no decoded column, so it is a cheap scan
    m = rows.count()
    partial = rows.select(col).mapInPandas(_misra_gries(k, col), schema)
    merged = partial.groupBy("item").agg(F.sum("count").alias("est"))
    margin = m / (k + 1)
    return merged.where(F.col("est") + F.lit(margin) >= F.lit(share * m)).select(
        F.col("item").alias(col), F.col("est").alias("plays")
    )

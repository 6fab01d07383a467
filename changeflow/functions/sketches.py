"""Fixed-size sketch aggregates, usable in batch and in streaming state.

Distinct counts use Spark's HLL sketch aggregate (``hll_sketch_agg``), whose
buffer has a fixed size per group and merges across tasks, so partial
aggregation absorbs hot keys. Small sets stay exact: the sketch keeps exact
hash coupons until it fills.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's register count: ~0.8% relative standard error.
LG_K = 14


def sketch_input(c: Column) -> Column:
    """The sketch skips empty strings, so every value gets a one-character prefix
    (an injective change: distinct values stay distinct, '' counts)."""
    return F.concat(F.lit("v"), c)


def distinct_sketch(c: Column, lg_k: int = LG_K) -> Column:
    """A mergeable distinct-count sketch of ``c`` (nulls ignored)."""
    return F.hll_sketch_agg(sketch_input(c), lg_k)


def approx_distinct(c: Column, lg_k: int = LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c``."""
    return F.hll_sketch_estimate(distinct_sketch(c, lg_k))

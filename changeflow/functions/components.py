"""Connected components of a graph given by its links.

Links are rewired in alternating steps until every node links to the least node of
its component: each node hands its neighbours the least node that it knows, first to
those above it, then to those below. The steps grow with the logarithm of the size of
a component, not with its longest path, and a node with very many links is only ever
reduced to a minimum and joined, which Spark splits over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import materialize


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _to_upper(links: DataFrame) -> DataFrame:
    """Links every neighbour above a node to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = _least(both).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_lower(links: DataFrame) -> DataFrame:
    """Links a node and its neighbours below to the least of them; ``a`` is above ``b``."""
    joined = links.join(_least(links), "a")
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.union(joined.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """The component of every node that has a link to another: node, component (its least node).

    ``links`` has two columns of one ordered type; direction, repeats and loops don't
    matter, and rows with a null are passed over. Each step is written to the shared
    folder, and steps go on until one changes nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, before = materialize(links.distinct(), job), None
    while True:
        # Unchanged links are counted alike, and their hashes add up alike.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = materialize(_to_lower(_to_upper(links)), job)

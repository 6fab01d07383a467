"""Graph plans over the user-artist play graph of the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import graph
from changeflow.plans.common import table


def _plays(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "music", ["usuario", "artista"])


def listener_artist_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of users and artists linked by shared plays."""
    return graph.components(_plays(spark, base))


def artist_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of artists over the co-listening graph (20 steps)."""
    return graph.pagerank(_plays(spark, base))


def similar_artists(spark: SparkSession, base: str) -> DataFrame:
    """For each artist the ten artists with the most overlapping listener sets."""
    return graph.jaccard_neighbours(_plays(spark, base))

"""Approximate views with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions import envelope as env
from changeflow.operators import sketches
from changeflow.plans.common import music_log, table


def approx_distinct_listeners_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per genre over the whole topic."""
    rows = env.play_rows(music_log(spark, base), ("usuario", "genero"))
    return sketches.distinct_per_group(rows, "genero", "usuario", "users")


def approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per genre."""
    rows = table(spark, base, "music", ["genero", "duracao"])
    return sketches.quantiles_per_group(rows, "genero", "duracao")


def approx_top_artists(spark: SparkSession, base: str) -> DataFrame:
    """Artists with at least 1% of all change events, counted in one pass."""
    rows = env.play_rows(music_log(spark, base), ("artista",))
    return sketches.heavy_hitters(rows, "artista", share=0.01)

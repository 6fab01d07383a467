"""Play views: counts and duration sums over change events or table rows.

Each view is a single-key hash aggregate that works on a batch or a streaming
DataFrame. The aggregates count change events, not table rows: an update
counts again, a delete or tombstone adds one to the NULL group. Group values
match exactly; null is one group.

Hot keys (one artist can hold a tenth of all events) are absorbed by Spark's
partial aggregation: each task sends at most one row per key to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.ordering import top_positions, with_positions

def genre_counts(rows: DataFrame) -> DataFrame:
    """Events per genre: ``genero, plays``."""
    return rows.groupBy("genero").agg(F.count(F.lit(1)).alias("plays"))


def user_durations(rows: DataFrame) -> DataFrame:
    """Summed duration per user: ``usuario, total_duration`` (null when all null)."""
    return rows.groupBy("usuario").agg(F.sum("duracao").cast("bigint").alias("total_duration"))


def artist_counts(rows: DataFrame) -> DataFrame:
    """Events per artist: ``artista, plays``."""
    return rows.groupBy("artista").agg(F.count(F.lit(1)).alias("plays"))


def ranking_order():
    """Plays descending, then artist by code point, null last."""
    return [F.col("plays").desc(), F.col("artista").asc_nulls_last()]


def artist_ranking(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """All artists by events, most first: ``position, artista, plays``.

    Without ``limit`` every group is numbered by a distributed sort; with it
    only the top ``limit`` rows are kept (a top-k, as the console shows).
    """
    counts = artist_counts(rows)
    ranked = (
        with_positions(counts, ranking_order())
        if limit is None
        else top_positions(counts, ranking_order(), limit)
    )
    return ranked.select("position", "artista", "plays")


def artist_ranking_sorted(rows: DataFrame) -> DataFrame:
    """The artist view as a stream maintains it: counts sorted by plays."""
    return artist_counts(rows).orderBy(*ranking_order())


def user_genre_durations(rows: DataFrame) -> DataFrame:
    """Per (user, genre): events and summed duration."""
    return rows.groupBy("usuario", "genero").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("duracao").cast("bigint").alias("total_duration"),
    )


def artist_listener_counts(rows: DataFrame) -> DataFrame:
    """Per non-null artist: distinct non-null users and events.

    Spark plans the distinct count in two aggregation levels keyed first on
    (artist, user), so a hot artist is spread across tasks before its final
    one-row-per-task merge.
    """
    return (
        rows.where(F.col("artista").isNotNull())
        .groupBy("artista")
        .agg(
            F.countDistinct("usuario").alias("listeners"),
            F.count(F.lit(1)).alias("plays"),
        )
    )


def genre_rows_current(table: DataFrame) -> DataFrame:
    """Rows per genre in a table version (rows, not events)."""
    return table.groupBy("genero").agg(F.count(F.lit(1)).alias("rows"))


def user_durations_current(table: DataFrame) -> DataFrame:
    """Summed duration and rows per user in a table version."""
    return table.groupBy("usuario").agg(
        F.sum("duracao").cast("bigint").alias("total_duration"),
        F.count(F.lit(1)).alias("rows"),
    )


def three_views(rows: DataFrame) -> DataFrame:
    """The three views in one long table: ``view, group_value, plays, total_duration``.

    One aggregation over a tagged expansion, so the play rows are read once
    and every view's partial aggregate is computed in the same stage.
    """
    tagged = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("genre").alias("view"), F.col("genero").alias("group_value"), F.lit(None).cast("int").alias("d")),
                F.struct(F.lit("user").alias("view"), F.col("usuario").alias("group_value"), F.col("duracao").alias("d")),
                F.struct(F.lit("artist").alias("view"), F.col("artista").alias("group_value"), F.lit(None).cast("int").alias("d")),
            )
        ).alias("t")
    ).select("t.*")
    agg = tagged.groupBy("view", "group_value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").cast("bigint").alias("s")
    )
    return agg.select(
        "view",
        "group_value",
        F.when(F.col("view") != "user", F.col("n")).alias("plays"),
        F.when(F.col("view") == "user", F.col("s")).alias("total_duration"),
    )

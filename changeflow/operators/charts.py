"""Weekly charts: the most played tracks of each week and how they got there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def monday(ms: Column) -> Column:
    """The UTC Monday of the week of a time in milliseconds, in any session time zone."""
    day = F.floor(ms / DAY_MS).cast("int")  # day 0 was a Thursday
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def weekly_chart(plays: DataFrame, k: int) -> DataFrame:
    """The ``k`` most played tracks per week, from plays (ms, usuario, artista, nome).

    Ties go to the track with more listeners, then by artist and title. ``last_position``
    is last week's (null if the track wasn't in that chart), ``peak`` the best one so far, ``weeks``
    the number of charts with the track so far. Plays without artist or title don't count.
    """
    named = plays.where("artista is not null and nome is not null")
    counts = named.groupBy(monday(F.col("ms")).alias("week"), "artista", "nome").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("usuario").alias("listeners")
    )
    # Each task passes on only its first k tracks of a week.
    order = Window.partitionBy("week").orderBy(F.desc("plays"), F.desc("listeners"), "artista", "nome")
    chart = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    track = Window.partitionBy("artista", "nome").orderBy("week")
    so_far = track.rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag(F.struct("week", "position")).over(track)
    return chart.select(
        "week", "position", "artista", "nome", "plays", "listeners", before.alias("before"),
        F.min("position").over(so_far).alias("peak"), F.count(F.lit(1)).over(so_far).cast("int").alias("weeks"),
    ).select(
        "week", "position", "artista", "nome", "plays", "listeners",
        F.when(F.col("before.week") == F.date_sub("week", 7), F.col("before.position")).alias("last_position"),
        "peak", "weeks",
    )

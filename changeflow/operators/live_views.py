"""The play views of a table that changes: rows move between groups and leave them.

A stream keeps the newest version of every row, by its place in the database's log. When a
newer one arrives, the old version's share is taken out of its groups and the new one's
is added. Each batch appends these differences, summed by group, so a view is the sum
of what its groups have gained and lost. A batch that is written again after a failure has
a later attempt, and only the last attempt of each batch counts.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_SHARE = ["genero", "artista", "usuario", "duracao", "known"]
_STATE = "versions binary"
_DIFFERENCE = "genero string, artista string, usuario string, duracao long, known long, plays long"

#: Rows with neighbouring ids share one entry of the state, so that a task handles them at once.
IDS_PER_ENTRY = 1024


def _packed(versions: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(versions, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _newest(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps each row's newest version; yields the shares that rows lose and those that they gain."""
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
    new = None if old is None else old.assign(arrived=False)
    for batch in batches:
        given = batch.drop(columns="entry").assign(arrived=True)
        # Of equal places in the log the first stays.
        known = given if new is None else pd.concat([new, given], ignore_index=True)
        new = known.sort_values(["lsn", "offset"], ascending=False, kind="stable").drop_duplicates("id")
    if new is None or not new["arrived"].any():
        return
    gained = new[new["arrived"]]
    state.update((_packed(new.drop(columns="arrived")),))
    shares = [gained[gained["present"]][_SHARE].assign(plays=1)]
    if old is not None:
        lost = old[old["present"] & old["id"].isin(gained["id"])][_SHARE].assign(plays=-1)
        lost[["duracao", "known"]] *= -1
        shares.append(lost)
    yield from (share for share in shares if len(share))


def row_differences(changes: DataFrame) -> DataFrame:
    """From a stream of decoded changes, what each row takes from and brings to its groups."""
    versions = changes.where("id is not null").select(
        F.floor(F.col("id") / IDS_PER_ENTRY).alias("entry"),
        F.col("id").cast("long").alias("id"),
        F.coalesce("lsn", F.lit(-1)).cast("long").alias("lsn"),
        F.col("offset").cast("long").alias("offset"),
        (F.col("op") != "d").alias("present"),
        "genero",
        "artista",
        "usuario",
        F.coalesce("duracao", F.lit(0)).cast("long").alias("duracao"),
        F.col("duracao").isNotNull().cast("long").alias("known"),
    )
    return versions.groupBy("entry").applyInPandasWithState(_newest, _DIFFERENCE, _STATE, "update", GroupStateTimeout.NoTimeout)


def append_differences(differences: DataFrame, epoch: int, target: str) -> None:
    """Adds a batch's differences to the table at ``target``, a row for each view and group."""
    views = [F.struct(F.lit(view).alias("view"), F.col(column).alias("group_value")) for view, column in
             (("genre", "genero"), ("artist", "artista"), ("user", "usuario"))]
    shares = differences.select(F.inline(F.array(*views)), "plays", "duracao", "known")
    summed = shares.groupBy("view", "group_value").agg(*(F.sum(c).alias(c) for c in ("plays", "duracao", "known")))
    attempt = F.lit(time.time_ns()).alias("attempt")
    summed.select("*", F.lit(epoch).cast("long").alias("epoch"), attempt).write.mode("append").parquet(target)


def table_views(spark: SparkSession, target: str) -> DataFrame:
    """The views as of the last batch: view, group_value, plays, total_duration.

    ``plays`` counts the rows of a genre or artist, ``total_duration`` sums a user's. A
    group that has lost its last row is gone.
    """
    differences = spark.read.parquet(target)
    last = differences.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    sums = differences.join(last, ["epoch", "attempt"]).groupBy("view", "group_value")
    found = sums.agg(*(F.sum(c).alias(c) for c in ("plays", "duracao", "known"))).where("plays > 0")
    of_user = F.col("view") == "user"
    return found.select(
        "view",
        "group_value",
        F.when(~of_user, F.col("plays")).alias("plays"),
        F.when(of_user & (F.col("known") > 0), F.col("duracao")).alias("total_duration"),
    )

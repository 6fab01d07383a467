"""Running views over a change stream: start, print, publish, fan out, finish.

A view is a streaming aggregate (``changeflow.operators.plays``) started as its
own streaming query with its own checkpoint, so views advance independently
and a restart with the same checkpoint resumes from committed offsets with
restored state. Without a checkpoint a launch rebuilds totals from the start
of the log.
"""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


@dataclass
class View:
    """A named streaming aggregate and the output mode it is emitted in."""

    name: str
    frame: DataFrame
    mode: str = "complete"
    # how to order rows when printing (the console shows the first rows only)
    print_order: tuple = ()
    # partitions of the view's state; fixed in the checkpoint at the first start
    state_partitions: int | None = None


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Starts streaming queries with ``n`` state partitions.

    A query copies the session's settings when it starts and keeps the
    partition count of its state in the checkpoint, so the session's own
    value is restored right after the start.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def few_keys_partitions(spark: SparkSession, cap: int = 32) -> int:
    """State partitions for views with few keys (genres, hours): the task slots, at most ``cap``."""
    return max(1, min(spark.sparkContext.defaultParallelism, cap))


def many_keys_partitions(spark: SparkSession) -> int:
    """State partitions for views keyed by users, artists or records: the task slots."""
    return max(1, spark.sparkContext.defaultParallelism)


def run_to_end(writer: DataStreamWriter, spark: SparkSession | None = None, partitions: int | None = None) -> StreamingQuery:
    """Processes everything available now in rate-limited batches, then stops."""
    if spark is None:
        query = writer.trigger(availableNow=True).start()
    else:
        with state_partitions(spark, partitions):
            query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_job(
    writer: DataStreamWriter, spark: SparkSession, partitions: int | None = None, finite: bool = True
) -> StreamingQuery:
    """Processes what is available now and stops, or, if not ``finite``, keeps polling
    until the query is stopped or fails."""
    if finite:
        return run_to_end(writer, spark, partitions)
    with state_partitions(spark, partitions):
        query = writer.start()
    query.awaitTermination()
    return query


class _Reports(StreamingQueryListener):
    """Collects (batch, input rows, output rows) of every batch until a query ends."""

    def __init__(self):
        self.rows: list[tuple[int, int, int]] = []
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        self.rows.append((report.batchId, report.numInputRows, report.sink.numOutputRows))

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


@contextmanager
def all_progress(spark: SparkSession) -> Iterator[list[tuple[int, int, int]]]:
    """The reports of the one query that runs to its end inside, however many batches it has.

    A query itself remembers only its last hundred.
    """
    reports = _Reports()
    spark.streams.addListener(reports)
    try:
        yield reports.rows
        reports.ended.wait(60)  # reports arrive in order, the end last
    finally:
        spark.streams.removeListener(reports)


def to_console(
    stream: DataFrame,
    mode: str = "complete",
    truncate: bool = False,
    num_rows: int = 20,
    checkpoint: str | None = None,
) -> DataStreamWriter:
    """Spark's console sink: the result table after each batch."""
    writer = (
        stream.writeStream.outputMode(mode)
        .format("console")
        .option("truncate", truncate)
        .option("numRows", num_rows)
    )
    return writer.option("checkpointLocation", checkpoint) if checkpoint else writer


def print_batch(name: str, df: DataFrame, epoch: int, order=(), num_rows: int = 20, truncate: bool = False) -> None:
    """Prints one batch of a view like the console sink; only ``num_rows`` reach the driver."""
    shown = df.orderBy(*order) if order else df
    print("-------------------------------------------")
    print(f"View: {name}  Batch: {epoch}")
    print("-------------------------------------------")
    shown.show(num_rows, truncate=truncate)
    sys.stdout.flush()


def start_view(
    view: View,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str | None,
    trigger: Mapping | None = None,
) -> StreamingQuery:
    """Starts one view; ``on_batch(df, epoch)`` receives each batch's output."""
    writer = view.frame.writeStream.outputMode(view.mode).foreachBatch(on_batch)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer
    with state_partitions(view.frame.sparkSession, view.state_partitions):
        return writer.start()


def run_views(
    views: list[View],
    on_batch: Callable[[View], Callable[[DataFrame, int], None]],
    checkpoint_root: str | None,
    finite: bool = True,
    trigger: Mapping | None = None,
) -> list[StreamingQuery]:
    """Feeds several views from one source until one of them stops or fails.

    ``finite`` runs each view over what is available now and waits for all of
    them; otherwise the views run until one terminates, and then the others
    are stopped too. A failure in any view is raised.
    """
    trig = {"availableNow": True} if finite else trigger
    queries = [
        start_view(v, on_batch(v), f"{checkpoint_root}/{v.name}" if checkpoint_root else None, trig)
        for v in views
    ]
    spark = views[0].frame.sparkSession
    try:
        if finite:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"view {q.name} failed: {q.exception()}")
    return queries


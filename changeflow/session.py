"""Session helpers: where jobs keep checkpoints and written tables.

Streaming checkpoints and tables that cut a long lineage must live on storage
every executor sees. The cluster names that place in ``spark.checkpoint.dir``;
jobs read it from the session. Only a single-machine session (``local[...]``
master) without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _configured(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Uses ``spark.checkpoint.dir`` (and registers it for ``DataFrame.checkpoint``).
    When it is unset on a local-mode session, names a new scratch folder;
    on a cluster it raises instead of falling back to a machine-local path.
    """
    sc = spark.sparkContext
    found = _configured(spark)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that checkpoint or write working "
                "tables need a folder shared by all executors"
            )
        found = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_paths(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a streaming job writes and where it keeps its progress.

    A job with a named ``target`` resumes there: its checkpoint lies beside the
    table unless named too. Without one, the job starts afresh in a new folder.
    """
    target = (target or f"{run_dir(spark, job)}/table").rstrip("/")
    return target, checkpoint or f"{target}.checkpoint"


def materialize(df: DataFrame, job: str, name: str = "part") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared folder and reads it back.

    Cuts the lineage of a result that later steps read more than once, so an
    expensive decode runs once and a lost executor does not recompute it.
    """
    path = f"{run_dir(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def unsorted_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """Writes with ``partitionBy`` keep up to ``most`` folders open at once in a task.

    Otherwise each task first sorts all its rows by folder, which takes memory for whole rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    old = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def bucketed(df: DataFrame, job: str, name: str, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Writes ``df`` once as a table bucketed (and sorted) by ``cols`` under the
    shared folder and returns it.

    Joins and aggregations on ``cols`` against another side hash-partitioned
    into the same number of partitions then read the table without shuffling
    it, which is what iterative jobs over a large, fixed input want. The
    bucket count defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{run_dir(spark, job)}/{name}"
    table = f"{job}_{name}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(n, *cols).sortBy(*cols).option("path", path).saveAsTable(table)
    return spark.table(table)

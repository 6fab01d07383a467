"""Read versions of the source table.

A database table is read over JDBC, split on the key into parallel range
reads; exports are Parquet. Either way callers get the table's six columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import ROW_FIELDS


def read_table(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    columns=ROW_FIELDS,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A version of the table. ``fmt="jdbc"`` takes ``url``, ``dbtable`` and,
    for a parallel read, ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``options``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load() if fmt == "jdbc" else reader.load(path)
    return df.select(*columns) if columns else df


class VersionedTable:
    """A Parquet table that is replaced as a whole, without ever overwriting stored rows.

    Each version is a folder ``version=N`` below ``target``. Readers take the newest one
    that is complete, so a write that stops half way changes nothing for them. Versions
    that this object wrote itself are deleted once ``keep`` newer ones are complete;
    others are left to the table's owner. One writer at a time.
    """

    def __init__(self, spark: SparkSession, target: str, keep: int = 2):
        self.spark, self.target, self.keep = spark, target.rstrip("/"), keep
        self._written: list[str] = []
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.target).getFileSystem(spark._jsc.hadoopConfiguration())

    def _folder(self, number: int) -> str:
        return f"{self.target}/version={number}"

    def _numbers(self) -> list[int]:
        if not self._files.exists(self._path(self.target)):
            return []
        names = [found.getPath().getName() for found in self._files.listStatus(self._path(self.target))]
        return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))

    def read(self) -> DataFrame | None:
        """The newest complete version; None if there is none yet."""
        for number in reversed(self._numbers()):
            if self._files.exists(self._path(f"{self._folder(number)}/_SUCCESS")):
                return self.spark.read.parquet(self._folder(number))
        return None

    def replace(self, rows: DataFrame) -> None:
        """Writes ``rows``, which may come from the table itself, as its next version."""
        folder = self._folder(max(self._numbers(), default=0) + 1)
        rows.write.parquet(folder)
        self._written.append(folder)
        while len(self._written) > self.keep:
            self._files.delete(self._path(self._written.pop(0)), True)


def upsert_rows(batch: DataFrame, table: VersionedTable, keys) -> None:
    """Puts ``batch`` into a table, replacing stored rows with the same ``keys``.

    A null key equals a null key. Applying the same batch twice leaves the same rows. Every
    call writes the whole table anew, so this suits tables of totals, not of events.
    """
    rows, current = batch, table.read()
    if current is not None:
        given = batch.select(*[F.col(k).alias(f"_given_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_given_{k}")) for k in keys]
        rows = batch.unionByName(current.join(given, same, "left_anti").select(*batch.columns))
    table.replace(rows)

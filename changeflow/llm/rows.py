"""Rows of tables that may have any columns, with any names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.session import materialize


def all_columns(df: DataFrame) -> list[Column]:
    """Every column by its whole name, dots and all."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def packed(df: DataFrame) -> Column:
    """A row as one struct, whose field names meet no others."""
    return F.struct(*all_columns(df)).alias("row")


def unpacked(names: list[str], **others: Column) -> list[Column]:
    """The columns of a packed row, those in ``others`` replaced."""
    return [others.get(name, F.col("row").getField(name)).alias(name) for name in names]


def numbered(df: DataFrame, job: str) -> DataFrame:
    """Written rows (number, row). Ids may be null or repeated; these numbers aren't."""
    return materialize(df.select(F.monotonically_increasing_id().alias("number"), packed(df)), job, "rows")

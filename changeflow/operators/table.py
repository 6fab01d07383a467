"""The source table's contract, and loading submitted rows into it.

The table declares ``id SERIAL PRIMARY KEY``, four ``VARCHAR(255)`` columns
and an ``INT`` duration. Checks that the database would make on insert become
column expressions; checks across rows (repeated ids, existing ids) become
aggregations and joins. New serial ids are numbered by a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.ordering import with_positions
from changeflow.schemas import INT_MAX, MAX_CHARS

TEXT_FIELDS = ("usuario", "nome", "artista", "genero")


def duration_text(c: Column) -> Column:
    """Duration text with surrounding white space removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def duration_ok(c: Column) -> Column:
    """True when the text is empty, null, or an optional sign and digits that fit INT."""
    t = duration_text(c)
    fits = t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()
    return c.isNull() | (t == "") | fits


def duration_int(c: Column) -> Column:
    """The duration as INT when it passes the check; null when empty, null or failing."""
    t = duration_text(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def too_long(fields=TEXT_FIELDS) -> Column:
    """True when any text field is longer than the column allows (code points)."""
    out = F.lit(False)
    for f in fields:
        out = out | F.coalesce(F.char_length(F.col(f)) > MAX_CHARS, F.lit(False))
    return out


def id_out_of_range(c: Column) -> Column:
    return c.isNotNull() & ~c.between(1, INT_MAX)


def repeated_ids(rows: DataFrame) -> DataFrame:
    """Ids given by two or more rows (one row per such id)."""
    given = rows.where(F.col("id").isNotNull())
    return given.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")


def look_up(rows: DataFrame, *marks: DataFrame) -> DataFrame:
    """Left joins on ``id``. Rows without an id, often most of them, can't match and
    go past the joins, in which they would all meet in one task."""
    given = rows.where(F.col("id").isNotNull())
    for mark in marks:
        given = given.join(mark, "id", "left")
    return given.unionByName(rows.where(F.col("id").isNull()), allowMissingColumns=True)


def conform(rows: DataFrame) -> DataFrame:
    """Labels each row with the first contract check it fails (``violation``) and
    adds ``duracao_int``. Repeated rows are kept and checked as they are."""
    flagged = look_up(rows, repeated_ids(rows).withColumn("_rep", F.lit(True)))
    violation = (
        F.when(id_out_of_range(F.col("id")), "id_out_of_range")
        .when(F.coalesce(F.col("_rep"), F.lit(False)), "id_repeated")
        .when(~duration_ok(F.col("duracao")), "duration_not_int")
        .when(too_long(), "too_long")
    )
    return flagged.withColumns({"violation": violation, "duracao_int": duration_int(F.col("duracao"))}).drop(
        "_rep"
    )


def max_id(table: DataFrame) -> int:
    """The last id issued by the table (0 when empty): one aggregate value."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, last_id: int, order=("received_at", "request_id")) -> DataFrame:
    """Numbers rows ``last_id + 1, last_id + 2, ...`` in ``order``."""
    return with_positions(rows, [F.col(c).asc() for c in order], out="id", start=last_id + 1)


def free_ids(spark: SparkSession, last_id: int, taken: DataFrame, needed: int) -> DataFrame:
    """The ``needed`` smallest integers above ``last_id`` not in ``taken.id``,
    with their rank (``k`` = 1, 2, ...)."""
    n_taken = taken.where(F.col("id") > last_id).select("id").distinct().count()
    candidates = spark.range(last_id + 1, last_id + needed + n_taken + 1).join(
        taken.select("id"), "id", "left_anti"
    )
    ranked = with_positions(candidates, [F.col("id").asc()], out="k", sort_result=False)
    return ranked.where(F.col("k") <= needed)


def bulk_load(spark: SparkSession, incoming: DataFrame, table: DataFrame) -> DataFrame:
    """Checks submitted plays and gives accepted ones their ids.

    One row per request (the earliest arrival of each ``request_id``):
    ``request_id, id, usuario, nome, artista, duracao, genero, reason``, with
    ``reason`` null for accepted rows and ``id``/``duracao`` null for rejected ones.
    """
    # the earliest arrival of each request; among equal arrival times the
    # smallest row (nulls first), so the choice is repeatable
    cols = ["received_at", "id", *TEXT_FIELDS, "duracao"]
    kept = incoming.groupBy("request_id").agg(F.min(F.struct(*cols)).alias("r")).select("request_id", "r.*")
    # only explicitly given ids are looked up: the table's id column is probed
    # with a semi join against them (small at run time, so AQE can broadcast it)
    given = kept.where(F.col("id").isNotNull()).select("id").distinct()
    existing = (
        table.select(F.col("id").cast("bigint").alias("id"))
        .join(given, "id", "left_semi")
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    checked = look_up(kept, existing, repeated_ids(kept).withColumn("_rep", F.lit(True)))
    reason = (
        F.when(id_out_of_range(F.col("id")), "id_out_of_range")
        .when(F.col("id").isNotNull() & F.coalesce(F.col("_exists"), F.lit(False)), "id_exists")
        .when(F.col("id").isNotNull() & F.coalesce(F.col("_rep"), F.lit(False)), "id_repeated")
        .when(~duration_ok(F.col("duracao")), "duration_not_int")
        .when(too_long(), "too_long")
    )
    labelled = checked.withColumn("reason", reason).withColumn("duracao", duration_int(F.col("duracao")))
    labelled = labelled.drop("_exists", "_rep")
    accepted_given = labelled.where(F.col("reason").isNull() & F.col("id").isNotNull())
    to_number = labelled.where(F.col("reason").isNull() & F.col("id").isNull())
    last = max_id(table)
    needed = to_number.count()
    numbered = with_positions(
        to_number.drop("id"), [F.col("received_at").asc(), F.col("request_id").asc()], out="k", sort_result=False
    )
    slots = free_ids(spark, last, accepted_given, needed)
    assigned = numbered.join(slots, "k").drop("k")
    rejected = labelled.where(F.col("reason").isNotNull()).withColumns(
        {"id": F.lit(None).cast("bigint"), "duracao": F.lit(None).cast("int")}
    )
    out_cols = ["request_id", "id", *TEXT_FIELDS[:3], "duracao", "genero", "reason", "received_at"]
    return (
        accepted_given.select(*out_cols)
        .unionByName(assigned.select(*out_cols))
        .unionByName(rejected.select(*out_cols))
    )

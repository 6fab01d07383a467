"""Capture a table into change events, and shape those events into log records.

Capture from table versions is a keyed comparison: a full outer join on the
key (a sort-merge join that shuffles both versions by ``id`` once), null-safe
equality on the value columns, and ``when`` for the operation. Events then get
a topic, an envelope, tombstones after deletes, and a partition and offset in
the log that keep each key's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions import envelope as env
from changeflow.functions.ordering import with_positions
from changeflow.schemas import KEY, MUSIC_TOPIC, TOPIC_PREFIX, VALUE_FIELDS

# Phases of a capture: the snapshot at first start, then streamed changes.
SNAPSHOT, STREAMING = 0, 1


def snapshot_events(table: DataFrame, key: str = KEY) -> DataFrame:
    """Every existing row as a snapshot change: ``op='r'``, the row as stored."""
    return table.select(F.lit("r").alias("op"), F.col(key).cast("bigint").alias(key), *VALUE_FIELDS)


def _differs(fields: Sequence[str]) -> Column:
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"o.{f}").eqNullSafe(F.col(f"n.{f}"))
    return ~same


def capture_changes(
    old: DataFrame, new: DataFrame, key: str = KEY, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Net inserts, updates and deletes from ``old`` to ``new``.

    Returns ``op, id`` and the new row's fields (null for deletes). Unchanged
    keys are dropped; several changes between the versions show as one.
    """
    o = old.select(F.col(key).cast("bigint").alias(key), *fields).alias("o")
    n = new.select(F.col(key).cast("bigint").alias(key), *fields).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    op = (
        F.when(in_old & in_new & _differs(fields), "u")
        .when(~in_old, "c")
        .when(~in_new, "d")
    )
    return (
        joined.select(
            op.alias("op"),
            F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
            *[F.col(f"n.{f}").alias(f) for f in fields],
        )
        .where(F.col("op").isNotNull())
    )


def with_tombstones(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Adds ``seq`` and ``value_is_null``; each delete gets a second row with
    ``seq=1``, ``op`` null and a null value (the tombstone)."""
    marks = F.when(
        F.col("op") == "d",
        F.array(F.lit(False), F.lit(True)),
    ).otherwise(F.array(F.lit(False)))
    exploded = changes.select("*", F.posexplode(marks).alias("seq", "value_is_null"))
    cols = [c for c in changes.columns if c != "op"]
    return exploded.select(
        *cols,
        F.col("seq").cast("int").alias("seq"),
        F.when(~F.col("value_is_null"), F.col("op")).alias("op"),
        "value_is_null",
    ).withColumns(
        {f: F.when(~F.col("value_is_null"), F.col(f)) for f in VALUE_FIELDS if f in cols}
    )


def capture_messages(
    before: DataFrame,
    after: DataFrame,
    key: str = KEY,
    schema: str = "public",
    table: str = "music",
    db: str = "musicdb",
) -> DataFrame:
    """The whole capture as events in log order.

    One ``r`` per row of the first version (phase 0), then per key the net
    change to the later version (phase 1), each delete followed by a
    tombstone. Columns: ``phase, seq, op, id``, the five fields,
    ``value_is_null`` and the source ``db``, ``schema``, ``table``.
    """
    snap = snapshot_events(before, key).withColumn("phase", F.lit(SNAPSHOT))
    snap = snap.withColumns({"seq": F.lit(0), "value_is_null": F.lit(False)})
    changes = with_tombstones(capture_changes(before, after, key)).withColumn("phase", F.lit(STREAMING))
    cols = ["phase", "seq", "op", key, *VALUE_FIELDS, "value_is_null"]
    events = snap.select(*cols).unionByName(changes.select(*cols))
    return events.withColumns({"db": F.lit(db), "schema": F.lit(schema), "table": F.lit(table)})


def include_tables(changes: DataFrame, tables: Sequence[str] = ("music",), table_col: str = "table") -> DataFrame:
    """Keeps the changes of the listed tables (exact, case-sensitive names)."""
    return changes.where(F.col(table_col).isin(*tables))


def route_topics(changes: DataFrame, prefix: str = TOPIC_PREFIX, out: str = "topic") -> DataFrame:
    """Adds the topic of each change: ``prefix.schema.table``."""
    return changes.withColumn(out, F.concat_ws(".", F.lit(prefix), F.col("schema"), F.col("table")))


def encode_messages(
    events: DataFrame,
    topic: str = MUSIC_TOPIC,
    key: str = KEY,
    with_schema: bool = True,
    lsn: Column | None = None,
    ms: Column | None = None,
) -> DataFrame:
    """Turns events into key and value bytes; tombstones get a null value.

    ``topic`` names the record types in the embedded schema part, as the JSON
    converter does (``<topic>.Key``, ``<topic>.Envelope``). ``lsn`` and ``ms`` are the
    changes' place in the database's log and their commit time, where known.
    """
    unknown = F.lit(None).cast("bigint")
    idc = F.col(key)
    after = F.when(F.col("op").isin("r", "c", "u"), env.row_struct())
    before = F.when(F.col("op") == "d", env.key_only_struct(idc))
    source = F.struct(
        F.lit("changeflow").alias("version"),
        F.lit("postgresql").alias("connector"),
        F.lit(TOPIC_PREFIX).alias("name"),
        (unknown if ms is None else ms).alias("ts_ms"),
        F.when(F.col("op") == "r", F.lit("true")).otherwise(F.lit("false")).alias("snapshot"),
        F.col("db").alias("db"),
        F.col("schema").alias("schema"),
        F.col("table").alias("table"),
        F.lit(None).cast("bigint").alias("txId"),
        (unknown if lsn is None else lsn).alias("lsn"),
    )
    value = env.encode_value(F.col("op"), before, after, source, F.lit(None).cast("bigint"), topic, with_schema)
    return events.withColumns(
        {
            "key": env.encode_key(idc, topic, with_schema),
            "value": F.when(~F.col("value_is_null"), value),
        }
    )


def assign_log_positions(messages: DataFrame, partitions: int = 8, key: str = KEY) -> DataFrame:
    """Gives each message a ``partition`` (by key) and a dense per-partition ``offset``.

    All messages of one key share a partition, and their offsets follow
    ``phase, key, seq``: the snapshot first, then each key's change and its
    tombstone. Numbering is a distributed sort, not one task per partition.
    """
    parted = messages.withColumn(
        "partition", F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")
    )
    return number_in_partitions(parted, key)


def number_in_partitions(messages: DataFrame, key: str = KEY) -> DataFrame:
    """Adds an ``offset`` from 0 in each ``partition``, by ``phase``, key and ``seq``."""
    order = [F.col("phase"), F.col(key), F.col("seq")]
    return with_positions(messages, order, out="offset", group="partition", start=0, sort_result=False)


def log_records(positioned: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """The seven Kafka columns of positioned, encoded messages."""
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return positioned.select(
        "key",
        "value",
        "topic",
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def decode_log(log: DataFrame) -> DataFrame:
    """Reads back id, op and the five fields from written key and value bytes."""
    fields = {"op": "op", **{f: f"after.{f}" for f in VALUE_FIELDS}}
    out = env.with_envelope(log, fields, unwrapped=False)
    return out.withColumn(KEY, env.key_id("key")).withColumn("value_is_null", F.col("value").isNull())


"""Decode, parse and encode change messages.

A change message is a Kafka record whose value is a JSON change envelope::

    {"schema": {...}, "payload": {"before", "after", "source", "op", "ts_ms", ...}}

Some producers write the bare envelope without the ``schema``/``payload``
wrapper. Everything here is a JVM-side column expression (``from_json``,
``to_json``, casts), so it stays inside whole-stage code generation and works
the same on batch and streaming DataFrames.

Parsing cost is dominated by tokenizing the JSON text, so every helper builds
a schema holding only the fields a caller asks for: fewer fields to convert
and fewer columns to carry through the plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.schemas import READER_SCHEMA, ROW_FIELDS, ROW_SCHEMA

_SOURCE_TYPES = {
    "version": T.StringType(),
    "connector": T.StringType(),
    "name": T.StringType(),
    "ts_ms": T.LongType(),
    "snapshot": T.StringType(),
    "db": T.StringType(),
    "schema": T.StringType(),
    "table": T.StringType(),
    "txId": T.LongType(),
    "lsn": T.LongType(),
}
SOURCE_SCHEMA = T.StructType([T.StructField(k, v) for k, v in _SOURCE_TYPES.items()])

# Types of the envelope fields a caller may ask for, by dotted path.
ENVELOPE_TYPES: dict[str, T.DataType] = {
    "op": T.StringType(),
    "ts_ms": T.LongType(),
    "after": ROW_SCHEMA,
    "before": ROW_SCHEMA,
    "source": SOURCE_SCHEMA,
    **{f"after.{f.name}": f.dataType for f in ROW_SCHEMA.fields},
    **{f"before.{f.name}": f.dataType for f in ROW_SCHEMA.fields},
    **{f"source.{k}": v for k, v in _SOURCE_TYPES.items()},
}


def _insert(tree: dict, path: list[str], dtype: T.DataType) -> None:
    head, rest = path[0], path[1:]
    if not rest:
        tree[head] = dtype
        return
    node = tree.setdefault(head, {})
    if isinstance(node, T.DataType):  # a whole struct already covers the subfield
        return
    _insert(node, rest, dtype)


def _to_struct(tree: dict) -> T.StructType:
    return T.StructType(
        [
            T.StructField(k, v if isinstance(v, T.DataType) else _to_struct(v))
            for k, v in tree.items()
        ]
    )


def schema_for(paths: Mapping[str, T.DataType]) -> T.StructType:
    """A nested schema holding exactly the given dotted paths."""
    tree: dict = {}
    for path, dtype in sorted(paths.items(), key=lambda kv: kv[0].count(".")):
        _insert(tree, path.split("."), dtype)
    return _to_struct(tree)


def _get(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c.getField(part)
    return c


def value_text(value: str | Column = "value") -> Column:
    """The message value as UTF-8 text; null stays null.

    Bytes that are not valid UTF-8 cannot be JSON text, so they give null too
    and every later parse treats them as unreadable.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(c.cast("string"))


def _envelope_schema(fields: Mapping[str, str], unwrapped: bool, wrapped_flag: str | None) -> T.StructType:
    paths = {f"payload.{p}": ENVELOPE_TYPES[p] for p in fields.values()}
    if unwrapped:
        paths.update({p: ENVELOPE_TYPES[p] for p in fields.values()})
    if wrapped_flag and not fields:
        paths["payload.op"] = T.StringType()
    return schema_for(paths)


def _fields_of(parsed: Column, fields: Mapping[str, str], unwrapped: bool, wrapped_flag: str | None) -> dict[str, Column]:
    payload = parsed.getField("payload")
    wrapped = payload.isNotNull()
    out: dict[str, Column] = {}
    for name, path in fields.items():
        inner = _get(payload, path)
        out[name] = F.when(wrapped, inner).otherwise(_get(parsed, path)) if unwrapped else inner
    if wrapped_flag:
        out[wrapped_flag] = F.coalesce(wrapped, F.lit(False))
    return out


def envelope_columns(
    fields: Mapping[str, str],
    value: str | Column = "value",
    *,
    unwrapped: bool = True,
    wrapped_flag: str | None = None,
) -> dict[str, Column]:
    """Columns for selected envelope fields of a message value.

    ``fields`` maps an output name to a path inside the envelope, such as
    ``"after.genero"``, ``"op"`` or ``"source.lsn"``. With ``unwrapped`` a value
    without an object ``payload`` is read as a bare envelope; otherwise such a
    value gives nulls. ``wrapped_flag`` names an extra boolean column telling
    whether the value is an object with an object ``payload``.

    Use ``with_envelope`` when several fields are read: it parses once per row.
    """
    parsed = F.from_json(value_text(value), _envelope_schema(fields, unwrapped, wrapped_flag))
    return _fields_of(parsed, fields, unwrapped, wrapped_flag)


_PARSED = "_envelope"


def add_once(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Adds derived columns so that each is computed once per row.

    The columns come out of a one-row generator (``inline``). Spark does not
    push a filter on a generator's output below the generator, so a later
    ``where`` on these columns cannot copy their (costly) expressions into a
    filter next to the scan, where they would be evaluated again.
    """
    row = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*[F.col(c) for c in df.columns if c not in cols], F.inline(F.array(row)))


def with_envelope(
    df: DataFrame,
    fields: Mapping[str, str],
    value: str = "value",
    *,
    unwrapped: bool = True,
    wrapped_flag: str | None = None,
) -> DataFrame:
    """Adds the selected envelope fields of ``value`` as columns.

    The value is parsed once into a struct column; the fields are read from
    it in a second projection, so branches that pick the wrapped or the bare
    form never parse the text again.
    """
    schema = _envelope_schema(fields, unwrapped, wrapped_flag)
    staged = df.withColumn(_PARSED, F.from_json(value_text(value), schema))
    cols = _fields_of(F.col(_PARSED), fields, unwrapped, wrapped_flag)
    return add_once(staged, cols).drop(_PARSED)


def key_id(key: str | Column = "key") -> Column:
    """The row key from a message key: ``payload.id``, or ``id`` when unwrapped."""
    c = F.col(key) if isinstance(key, str) else key
    parsed = F.from_json(
        c.cast("string"),
        "payload STRUCT<id: BIGINT>, id BIGINT",
    )
    payload = parsed.getField("payload")
    return F.when(payload.isNotNull(), payload.getField("id")).otherwise(parsed.getField("id"))


def change_id(op: Column, after_id: Column, before_id: Column) -> Column:
    """Row id of a change: the after-image id, or the before-image id of a delete."""
    return F.when(op == "d", before_id).otherwise(after_id).cast("bigint")


# --- the reader's path: bytes -> text -> envelope -> flat play row ---------


def decode_values(log: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Adds the value decoded from bytes to UTF-8 text."""
    return log.withColumn(out, value_text(value))


def parse_envelopes(
    log: DataFrame, value: str = "value", out: str = "data", schema: T.StructType = READER_SCHEMA
) -> DataFrame:
    """Adds the value parsed against the reader's envelope schema.

    Parsing is permissive: text that is not JSON, an array, or an envelope
    without ``payload`` gives null fields instead of failing the job; a
    mistyped field nulls only itself.
    """
    return log.withColumn(out, F.from_json(value_text(value), schema))


def after_struct(value: str | Column = "value", fields=ROW_FIELDS) -> Column:
    """``payload.after`` of a wrapped envelope as a struct of the chosen row fields."""
    schema = T.StructType([f for f in ROW_SCHEMA.fields if f.name in fields])
    parsed = F.from_json(
        value_text(value),
        T.StructType([T.StructField("payload", T.StructType([T.StructField("after", schema)]))]),
    )
    return parsed.getField("payload").getField("after")


def play_rows(log: DataFrame, fields=ROW_FIELDS, value: str = "value", keep=()) -> DataFrame:
    """One flat row per message: the chosen after-image fields, null when absent.

    This is the reader's decode: only ``payload.after`` is read, so deletes,
    tombstones and unparsable values give all-null rows. Only the requested
    fields are parsed.
    """
    after = after_struct(value, fields)
    return log.select(*keep, *[after.getField(f).alias(f) for f in fields])


def after_image(parsed: DataFrame, data: str = "data", keep=()) -> DataFrame:
    """Flattens ``payload.after`` of a parsed envelope into the six row columns."""
    return parsed.select(*keep, f"{data}.payload.after.*")


# --- the inverse: rows -> message bytes -------------------------------------

_CONNECT_TYPES = {"id": "int32", "duracao": "int32"}


def _connect_row_schema(name: str, field: str | None = None, optional: bool = True) -> str:
    parts = []
    for f in ROW_FIELDS:
        t = _CONNECT_TYPES.get(f, "string")
        if f == "id":
            parts.append(f'{{"type":"{t}","optional":false,"field":"id","default":0}}')
        else:
            parts.append(f'{{"type":"{t}","optional":true,"field":"{f}"}}')
    tail = f',"field":"{field}"' if field else ""
    opt = "true" if optional else "false"
    return f'{{"type":"struct","fields":[{",".join(parts)}],"optional":{opt},"name":"{name}"{tail}}}'


def connect_key_schema(topic: str) -> str:
    """Schema part of a key in the JSON converter's layout (``schemas.enable``)."""
    return (
        '{"type":"struct","fields":[{"type":"int32","optional":false,"field":"id","default":0}],'
        f'"optional":false,"name":"{topic}.Key"}}'
    )


def connect_value_schema(topic: str) -> str:
    """Schema part of an envelope in the JSON converter's layout."""
    row = f"{topic}.Value"
    source = (
        '{"type":"struct","fields":['
        '{"type":"string","optional":false,"field":"version"},'
        '{"type":"string","optional":false,"field":"connector"},'
        '{"type":"string","optional":false,"field":"name"},'
        '{"type":"int64","optional":false,"field":"ts_ms"},'
        '{"type":"string","optional":true,"field":"snapshot"},'
        '{"type":"string","optional":false,"field":"db"},'
        '{"type":"string","optional":false,"field":"schema"},'
        '{"type":"string","optional":false,"field":"table"},'
        '{"type":"int64","optional":true,"field":"txId"},'
        '{"type":"int64","optional":true,"field":"lsn"}],'
        '"optional":false,"name":"postgresql.Source","field":"source"}'
    )
    return (
        '{"type":"struct","fields":['
        f"{_connect_row_schema(row, 'before')},{_connect_row_schema(row, 'after')},{source},"
        '{"type":"string","optional":false,"field":"op"},'
        '{"type":"int64","optional":true,"field":"ts_ms"}],'
        f'"optional":false,"name":"{topic}.Envelope","version":2}}'
    )


_JSON_OPTS = {"ignoreNullFields": "false"}


def _wrap(schema_json: str | None, payload: Column) -> Column:
    body = F.to_json(payload, _JSON_OPTS)
    if schema_json is None:
        return body
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), body, F.lit("}"))


def encode_key(id_col: Column, topic: str, with_schema: bool = True) -> Column:
    """Message key bytes: ``{"schema":..,"payload":{"id":N}}``."""
    schema = connect_key_schema(topic) if with_schema else None
    return _wrap(schema, F.struct(id_col.cast("int").alias("id"))).cast("binary")


def encode_value(
    op: Column,
    before: Column,
    after: Column,
    source: Column,
    ts_ms: Column,
    topic: str,
    with_schema: bool = True,
) -> Column:
    """Message value bytes of one change envelope; nulls are written as JSON null."""
    payload = F.struct(
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
        op.alias("op"),
        ts_ms.alias("ts_ms"),
    )
    schema = connect_value_schema(topic) if with_schema else None
    return _wrap(schema, payload).cast("binary")


def row_struct(prefix: str = "") -> Column:
    """The six row columns (optionally prefixed) as a struct of the reader's types."""
    return F.struct(
        *[
            F.col(prefix + f.name).cast(f.dataType).alias(f.name)
            for f in ROW_SCHEMA.fields
        ]
    )


def key_only_struct(id_col: Column) -> Column:
    """A before-image that carries only the key, as a delete without full replica identity."""
    return F.struct(
        *[
            (id_col.cast("int") if f.name == "id" else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in ROW_SCHEMA.fields
        ]
    )

"""Documents of the results collection: build, type, render, compare.

Documents come in three shapes (genre, user, artist) and two naming styles:
older writers used ``count`` and ``sum(duracao)`` and no tags, newer ones
``plays``, ``total_duration``, ``query`` and ``epoch``. Typing is one
``from_json`` per document; presence and JSON-type questions use the variant
type, which keeps every field of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources.collection import object_id

_JSON_OPTS = {"ignoreNullFields": "false"}

# Fields read from a document; alternatives are older names of the same measure.
_DOC_FIELDS = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("genero", T.StringType()),
        T.StructField("usuario", T.StringType()),
        T.StructField("artista", T.StringType()),
        T.StructField("plays", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("sum(duracao)", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

SHAPES = (("genre", "genero"), ("user", "usuario"), ("artist", "artista"))


def view_documents(
    df: DataFrame, query: str, epoch: int, group: str, measures: tuple[str, ...], created: Column | None = None
) -> DataFrame:
    """Turns one batch of a view into documents: ``_id`` and ``doc`` (JSON text).

    The id hashes (query, epoch, group value) after the creation second, so
    the documents of one batch have distinct ids.
    """
    seconds = F.unix_seconds(created if created is not None else F.current_timestamp())
    oid = object_id(seconds, F.lit(query), F.lit(epoch), F.coalesce(F.col(group), F.lit("\u0000null")))
    body = F.struct(
        F.struct(oid.alias("$oid")).alias("_id"),
        F.lit(query).alias("query"),
        F.lit(epoch).cast("bigint").alias("epoch"),
        F.col(group).alias(group),
        *[F.col(m).alias(m) for m in measures],
    )
    return df.select(oid.alias("_id"), F.to_json(body, _JSON_OPTS).alias("doc"))


def typed_documents(docs: DataFrame, keep=()) -> DataFrame:
    """One typed row per document covering all shapes and naming styles.

    A missing, null or mistyped field is null; ``plays`` falls back to
    ``count`` and ``total_duration`` to ``sum(duracao)``.
    """
    d = F.from_json(F.col("doc"), _DOC_FIELDS)
    return docs.select(
        "_id",
        *keep,
        d.getField("query").alias("query"),
        d.getField("epoch").alias("epoch"),
        d.getField("genero").alias("genero"),
        d.getField("usuario").alias("usuario"),
        d.getField("artista").alias("artista"),
        F.coalesce(d.getField("plays"), d.getField("count")).alias("plays"),
        F.coalesce(d.getField("total_duration"), d.getField("sum(duracao)")).alias("total_duration"),
    )


def _present(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant").isNotNull()


def latest_values(docs: DataFrame) -> DataFrame:
    """Per shape and group value, the latest document's measure.

    Creation time is the first 8 hex digits of ``_id``; ties go to the
    greatest ``_id``. ``max_by`` reduces per task before the shuffle, so one
    busy group does not concentrate in one task.
    """
    v = F.try_parse_json(F.col("doc"))
    shape = F.when(_present(v, "genero"), "genre").when(_present(v, "usuario"), "user").when(
        _present(v, "artista"), "artist"
    )
    group = (
        F.when(shape == "genre", F.try_variant_get(v, "$.genero", "string"))
        .when(shape == "user", F.try_variant_get(v, "$.usuario", "string"))
        .when(shape == "artist", F.try_variant_get(v, "$.artista", "string"))
    )
    shaped = typed_documents(
        docs.withColumns({"shape": shape, "group_value": group}), keep=("shape", "group_value")
    )
    created = F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint")
    latest = (
        shaped.where(F.col("shape").isNotNull())
        .groupBy("shape", "group_value")
        .agg(F.max_by(F.struct("plays", "total_duration", "_id"), F.struct(created, F.col("_id"))).alias("d"))
    )
    return latest.select(
        "shape",
        "group_value",
        F.when(F.col("shape") != "user", F.col("d.plays")).alias("plays"),
        F.when(F.col("shape") == "user", F.col("d.total_duration")).alias("total_duration"),
        F.col("d._id").alias("_id"),
    )


def canonical_content(doc: Column) -> Column:
    """The document without ``_id`` as canonical JSON: fields sorted, spacing dropped."""
    fields = F.try_variant_get(F.try_parse_json(doc), "$", "map<string,variant>")
    texts = F.transform_values(F.map_filter(fields, lambda k, _v: k != "_id"), lambda _k, v: F.to_json(v))
    return F.to_json(F.array_sort(F.map_entries(texts)))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Documents whose content repeats another's: ``_id, first_id, copies``."""
    keyed = docs.select("_id", F.sha2(canonical_content(F.col("doc")), 256).alias("content"))
    groups = keyed.groupBy("content").agg(
        F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, "content").select("_id", "first_id", "copies")


def render_lines(docs: DataFrame) -> DataFrame:
    """Each document as one line of JSON text, ``_id`` included."""
    return docs.select("_id", F.to_json(F.try_parse_json(F.col("doc"))).alias("line"))

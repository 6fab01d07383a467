"""Read the change log: as a batch replay or as an endless stream.

In production the log is a Kafka topic read with Spark's ``kafka`` source. Landed
copies of a topic are Parquet with the same seven columns, which is what the
local form reads. Either way the topic filter is the first operator, so on
Parquet it becomes a pushed-down scan filter and other topics are never decoded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import LOG_COLUMNS, LOG_SCHEMA, MUSIC_TOPIC


#: The most that a batch takes from a backlog, unless the caller names a limit.
BATCH_LIMITS = {"kafka": {"maxOffsetsPerTrigger": "50000000"}, "files": {"maxFilesPerTrigger": "1000"}}


def _topic_filter(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.where(F.col("topic") == topic)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan with fewer splits than the session has task slots.

    Decoding JSON costs far more than reading it, and a landed log in a few
    large row groups scans as a few tasks. Such a scan is redistributed round
    robin over the default parallelism; a large log already has more splits
    than slots and is left as it is (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def read_change_log(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = MUSIC_TOPIC,
    *,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every record of a topic from first to last offset, as one batch.

    ``fmt="kafka"`` reads the topic from the brokers named in ``options``
    (``kafka.bootstrap.servers``) between the earliest and latest offsets;
    otherwise ``path`` is a landed copy. ``topic=None`` keeps all topics.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        if topic is not None:
            reader = reader.option("subscribe", topic)
        df = (
            reader.option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
        return df.select(*LOG_COLUMNS)
    df = spark.read.options(**(options or {})).format(fmt).load(path)
    return spread(_topic_filter(df.select(*LOG_COLUMNS), topic))


def rate_limited(fmt: str, options: Mapping[str, str] | None) -> dict[str, str]:
    """Source options, with a limit on the size of a batch unless they name one."""
    given = dict(options or {})
    if any(name.lower().startswith("max") and name.lower().endswith("pertrigger") for name in given):
        return given
    return BATCH_LIMITS["kafka" if fmt == "kafka" else "files"] | given


def read_change_stream(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = MUSIC_TOPIC,
    *,
    fmt: str = "parquet",
    starting: str = "earliest",
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribes to a topic from ``starting`` and delivers its records without end.

    With ``fmt="kafka"`` this is Spark's Kafka source; otherwise a file stream
    over landed log files, which picks up new files as they arrive. A backlog is worked
    off in batches of limited size: see ``BATCH_LIMITS``, or name a limit in ``options``
    (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``, ``maxBytesPerTrigger``).
    ``min_partitions`` splits Kafka's offset ranges into at least that many tasks;
    files are decoded in the tasks that read them.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**rate_limited(fmt, options))
        if topic is not None:
            reader = reader.option("subscribe", topic)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        df = reader.option("startingOffsets", starting).load()
        return df.select(*LOG_COLUMNS)
    df = spark.readStream.schema(LOG_SCHEMA).options(**rate_limited(fmt, options)).format(fmt).load(path)
    return _topic_filter(df.select(*LOG_COLUMNS), topic)


def in_log_order(messages: DataFrame) -> DataFrame:
    """The records of each topic partition in one task, by offset: a producer then
    sends the changes of a key in their order."""
    return messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")


def publish_log(
    messages: DataFrame,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Appends log records (Kafka's columns) to a topic or a landed log table."""
    if fmt == "kafka":
        (
            in_log_order(messages)
            .select("key", "value", "topic", "partition")
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    messages.write.mode("append").options(**(options or {})).format(fmt).save(path)

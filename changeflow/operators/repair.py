"""Mend a change log that has lost messages: what to append so that its replay gives the table.

The log's state is compared with the table by id. Rows that the log lacks or holds with
other values are sent again as snapshot changes, rows that only the log has are
deleted. The new messages carry a database log position above all others, so each is the newest
change of its row, and they go to the partition that has the row's earlier messages.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from changeflow.operators import capture as cap
from changeflow.operators import history as hist
from changeflow.schemas import KEY, MUSIC_TOPIC, VALUE_FIELDS
from changeflow.session import materialize

_JOB = "log_repair"


def log_state(log: DataFrame) -> tuple[DataFrame, int]:
    """The newest change of every id, and the greatest database log position of any message."""
    seen = Observation()
    messages = hist.decoded_changes(log, any_op=True).observe(seen, F.max("lsn").alias("lsn"))
    changes = messages.where(F.col("op").isin(*hist.CHANGE_OPS))
    state = materialize(hist.latest_changes(changes), _JOB, "state")
    return state, seen.get["lsn"] or 0


def missing_messages(log: DataFrame, table: DataFrame, topic: str = MUSIC_TOPIC) -> tuple[DataFrame, DataFrame]:
    """The log records to append, and the log's state before them.

    Rows without an id can't be logged and are left out; of rows that share an id, the
    greatest counts. A null value equals only null. Records of a partition follow its last
    offset without gaps, each tombstone directly after its delete.
    """
    state, last = log_state(log)
    changes = cap.capture_changes(hist.present_rows(state), one_row_per_id(table))
    changes = changes.withColumn("op", F.when(F.col("op") == "d", "d").otherwise("r"))
    # One row per partition of the topic.
    ends = log.groupBy("partition").agg(F.max("offset").alias("end"))
    partitions = (ends.agg(F.max("partition")).first()[0] or 0) + 1
    placed = cap.with_tombstones(changes).join(state.select(F.col("id").cast("bigint").alias(KEY), "partition"), KEY, "left")
    usual = F.pmod(F.xxhash64(KEY), F.lit(partitions)).cast("int")
    placed = placed.withColumns({"partition": F.coalesce("partition", usual), "topic": F.lit(topic), "phase": F.lit(cap.STREAMING)})
    numbered = cap.number_in_partitions(placed).join(F.broadcast(ends), "partition", "left")
    numbered = numbered.withColumn("offset", F.col("offset") + F.coalesce(F.col("end") + 1, F.lit(0)))
    names = topic.split(".")
    source = {"db": F.lit("musicdb"), "schema": F.lit(names[-2]), "table": F.lit(names[-1])}
    now = F.lit(time.time_ns() // 1_000_000)
    encoded = cap.encode_messages(numbered.withColumns(source), topic, lsn=F.lit(last + 1), ms=now)
    return materialize(cap.log_records(encoded), _JOB, "messages"), state


def one_row_per_id(table: DataFrame) -> DataFrame:
    rows = table.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.struct(*VALUE_FIELDS)).alias("row"))
    return rows.select(KEY, "row.*")


def remaining_differences(state: DataFrame, messages: DataFrame, table: DataFrame) -> DataFrame:
    """Ids that still differ from the table once ``messages`` follow a log with this ``state``."""
    after = state.unionByName(hist.decoded_changes(messages).select(*state.columns))
    return cap.capture_changes(hist.present_rows(hist.latest_changes(after)), one_row_per_id(table))

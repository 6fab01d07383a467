"""Repeated passages: runs of lines that occur before, in any document, are deleted.

The documents' lines are read as one long sequence of line ids. Prefix doubling ranks
the suffixes of that sequence: first by their first line, then by two, four and more
lines, each rank made of two ranks of half the length. Suffixes that agree on their
first n lines stand together in the suffix array; such an interval, whose longest
common prefix is n lines or more, is found by the ranks that cover those n lines.
Lines and runs that occur once drop out on the way, so little is left to rank after
the first step.

A run counts from ``MIN_WORDS`` words on. Any repeated run of that many words is
covered by the shortest such runs that begin at each of its lines and that end at
each of them, so only those are looked up, and they have at most ``MIN_WORDS`` lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.ordering import with_positions
from changeflow.llm.rows import packed, unpacked
from changeflow.session import materialize

MIN_WORDS = 50

#: A worker hands on its lines in lots of about this size, which bounds its memory.
ROWS_AT_ONCE = 2000

_LINES = "doc_id long, key binary, nth int, line int, left int, id binary, runs array<struct<length:int,last:int>>"


def _key(doc_id: Column, text: Column) -> Column:
    """Names a document, by id and text; equal for repeated rows only."""
    return F.unhex(F.md5(F.concat_ws(":", doc_id.cast("string"), text)))


def _shortest_runs(words: np.ndarray, least: int) -> list[set[int]]:
    """For each line, the lengths of the shortest runs from there that have enough words:
    those that can't end earlier, and those that can't begin later."""
    total = np.concatenate([[0], np.cumsum(words)])
    runs: list[set[int]] = [set() for _ in words]
    for start, end in enumerate(np.searchsorted(total, total[:-1] + least).tolist()):
        if end < len(total):
            runs[start].add(end - start)
    for end, start in enumerate((np.searchsorted(total, total[1:] - least, side="right") - 1).tolist(), 1):
        if start >= 0:
            runs[start].add(end - start)
    return runs


def _lines_of(least: int):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "key", "nth", "line", "left", "id", "runs"]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"], strict=True):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                found = [(i, x.encode()) for i, x in enumerate(text.split("\n"), 1) if x and not x.isspace()]
                runs = _shortest_runs(np.array([len(x.split()) or 1 for _, x in found], "i8"), least) if found else []
                for nth, ((line, content), lengths) in enumerate(zip(found, runs, strict=True)):
                    windows = [{"length": n, "last": found[nth + n - 1][0]} for n in sorted(lengths)]
                    rows.append(
                        (doc_id, key, nth, line, len(found) - nth, xxhash.xxh3_128_digest(content), windows)
                    )
                if len(rows) >= ROWS_AT_ONCE:
                    yield frame(rows)
                    rows = []
            yield frame(rows)

    return lines


def _repeated(df: DataFrame, by: list[str]) -> DataFrame:
    """Ranks of the values of ``by`` that occur more than once, in their order."""
    again = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return with_positions(again, [F.col(c) for c in by], out="rank", sort_result=False)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that belong to a later copy of a run: key (of the document), deleted (line numbers from 1).

    The first copy is the one in the document of the least id, nulls first; within
    a document, the upper one. Rows equal in id and text count as one document.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    lines = (
        texts.select(F.col("doc_id").cast("long"), _key(F.col("doc_id"), F.col("text")).alias("key"), "text")
        .mapInPandas(_lines_of(min_words), _LINES)
        .withColumn("at", F.monotonically_increasing_id())  # lines of a document follow one another
    )
    lines = materialize(lines, "line_dedup")
    longest = lines.agg(F.max(F.array_max(F.transform("runs", lambda r: r["length"])))).first()[0] or 0
    place = F.struct("doc_id", "key", "nth")
    runs = lines.select("at", "key", "line", place.alias("place"), F.explode("runs").alias("run")).select(
        "at", "key", "line", "place", "run.length", "run.last"
    )
    ranks = lines.join(_repeated(lines, ["id"]), "id").select("at", "left", "rank")
    later, size = None, 1
    while size <= longest:
        ranks = materialize(ranks, "line_dedup")
        # A run of up to twice the size is covered by the rank of its start and the rank of its end.
        head = ranks.select("at", F.col("rank").alias("head"))
        tail = ranks.select(F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        known = (
            runs.where(F.col("length").between(size, 2 * size - 1))
            .join(head, "at")
            .join(tail, F.col("at") + F.col("length") - size == F.col("tail_at"))
        )
        interval = ["length", "head", "tail"]
        first = known.groupBy(*interval).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        copies = known.join(first.drop("n"), interval).where("place > first").select("key", "line", "last")
        later = copies if later is None else later.unionByName(copies)
        if 2 * size > longest:
            break
        after = ranks.select((F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        pairs = ranks.where(F.col("left") > size).join(after, "at")
        ranks = _doubled(pairs)
        size *= 2
    if later is None:
        return lines.where("false").select("key", F.array("line").alias("deleted"))
    numbers = later.select("key", F.explode(F.sequence("line", "last")).alias("line"))
    return numbers.groupBy("key").agg(F.collect_set("line").alias("deleted"))


def _doubled(pairs: DataFrame) -> DataFrame:
    """Ranks of twice the length, from rows of (at, left, rank, next)."""
    pairs = pairs.withColumnRenamed("rank", "here")
    return pairs.join(_repeated(pairs, ["here", "next"]), ["here", "next"]).select("at", "left", "rank")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs taken out of ``text``, and
    ``deleted_lines``, their numbers (empty if there are none).

    All rows and columns stay; a text that was all copies is empty, a null text null.
    A column ``deleted_lines`` that was there before is replaced.
    """
    rows = without_repeated_lines(docs, min_words)
    return rows.select(*unpacked([x for x in docs.columns if x != "deleted_lines"], text=F.col("text")), "deleted_lines")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row as it was (``row``), its ``text`` without later copies, and ``deleted_lines``."""
    # Texts are shuffled once whatever the number of copies, so needs grow with the input alone.
    found = repeated_lines(docs, min_words).hint("merge").select(
        "key", "deleted"
    )
    text = F.col("row.text")
    lines = F.split(text, "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), "deleted"), lambda i: F.element_at(lines, i))
    kept_text = F.when(F.col("deleted").isNull(), text).otherwise(F.array_join(kept, "\n"))
    joined = docs.select(packed(docs)).join(found, _key(F.col("row.doc_id"), text) == F.col("key"), "left")
    deleted = F.sort_array(F.coalesce("deleted", F.array().cast("array<int>")))
    return joined.select("row", kept_text.alias("text"), deleted.alias("deleted_lines"))

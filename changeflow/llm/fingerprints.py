"""Texts whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits; each says whether more than half the hashes of the text's
word shingles have it set. Two texts are linked if their fingerprints differ in at most
``DIFFERENT`` bits.

Fingerprints that differ in three bits agree on all segments but three of those that the
bits are cut into, so each pair meets in the bucket of the segments that it agrees on.
For the fingerprints of a bucket the distances to ``PIVOTS`` reference fingerprints are
computed first. No two distances to the same reference can differ by more than the
fingerprints do, so a pair is discarded by the greatest difference in its two rows of that
table, and only survivors are compared bit by bit.

A bucket gives the links that hold it together, not all its pairs. Buckets with too many
fingerprints for one task are cut by more segments, which leaves so few free bits that
no bucket can pass the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.components import connected_components
from changeflow.session import materialize

BITS = 64
DIFFERENT = 3
SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 32, "u8")

#: Segments for all fingerprints, and for those of buckets with more than ``MOST`` of them.
SEGMENTS, FINE_SEGMENTS = 6, 16
#: Three of 16 segments have 12 bits: no more fingerprints fit in a bucket of the others.
MOST = 1 << (DIFFERENT * BITS // FINE_SEGMENTS)
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15

_JOB = "fingerprints"


def fingerprint(text: str | None, width: int = 3) -> int:
    """The fingerprint of a text; 0 without words.

    Words stand between ASCII white space, A-Z counts as a-z, repeated shingles count
    each time, and fewer words than ``width`` are one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII counts as white space or upper case
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    total = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", total)
    counts = np.zeros(BITS, "i8")
    for i in range(0, total, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype="i8")
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def spanning_links(prints: np.ndarray, table: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which links connect, as pairs of places.

    ``table`` has the distances of each to the reference fingerprints.
    """
    links, left, reached = [], np.arange(len(prints)), []
    while left.size:
        if reached:
            at = reached.pop()
        else:
            at, left = left[0], left[1:]
        kept = np.abs(table[left] - table[at]).max(1, initial=0) <= DIFFERENT
        near = left[kept]
        found = near[np.bitwise_count(prints[near] ^ prints[at]) <= DIFFERENT]
        if found.size:
            left = np.setdiff1d(left, found, assume_unique=True)
            reached.extend(found.tolist())
            links.extend(zip(repeat(int(at)), found.tolist(), strict=False))
    return links


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch.column(0)
        members = buckets.flatten()
        prints = members.field("print").to_numpy().view("u8")
        ids = members.field("id").to_numpy()
        table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype("i1")
        borders = np.cumsum([0, *buckets.value_lengths().to_pylist()])
        links = [
            (start + a, start + b)
            for start, stop in pairwise(borders.tolist())
            for a, b in spanning_links(prints[start:stop], table[start:stop])
        ]
        a, b = np.array(links, "i8").reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _masks(segments: int) -> list[int]:
    """For each choice of segments that may differ, the bits of the others, as signed numbers."""
    borders = [BITS * k // segments for k in range(segments + 1)]
    parts = [(1 << stop) - (1 << start) for start, stop in pairwise(borders)]
    kept = [(1 << BITS) - 1 - sum(free) for free in combinations(parts, DIFFERENT)]
    return np.array(kept, "u8").view("i8").tolist()


def _links(prints: DataFrame, segments: int) -> DataFrame:
    """Links between fingerprints (id, print) by buckets of all segments but three."""
    keys = F.transform(F.array(*map(F.lit, _masks(segments))), lambda mask: F.col("print").bitwiseAND(mask))
    keyed = prints.select("id", "print", F.posexplode(keys).alias("mask", "key"))
    buckets = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = materialize(buckets, _JOB, "buckets")
    keyed = keyed.join(buckets, ["mask", "key"])
    members = keyed.where(F.col("n") <= MOST).groupBy("mask", "key").agg(F.collect_list(F.struct("id", "print")).alias("members"))
    links = members.select("members").mapInArrow(_connect, "a long, b long").distinct()
    if segments == FINE_SEGMENTS or buckets.where(F.col("n") > MOST).isEmpty():
        return links
    crowded = materialize(keyed.where(F.col("n") > MOST).select("id", "print").distinct(), _JOB, "crowded")
    return links.union(_links(crowded, FINE_SEGMENTS))


def fingerprint_components(docs: DataFrame, width: int = 3) -> DataFrame:
    """For every row of ``docs``: doc_id, fingerprint (hexadecimal), component_id.

    ``component_id`` is the least id that links lead to. Null texts and texts without
    words have the fingerprint zero, which is linked like any other. Rows without an id
    are linked with nothing and have no component. Repeated rows are repeated in the result.
    """

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, width) for text in texts], "u8").view("i8"))

    texts = materialize(docs.select("doc_id", signed(F.col("text")).alias("print")), _JOB, "texts")
    classes = texts.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, _JOB, "classes")
    found = connected_components(_links(classes, SEGMENTS), _JOB).withColumnRenamed("node", "id")
    labels = classes.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return texts.join(labels, "print", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )

"""Packing documents into shards of near equal size, copies of one text together.

Groups of equal texts are packed best-fit-decreasing: from the largest down, each
enters the fullest shard that still has room for it, found in a balanced tree of the
shards' remaining room. The least capacity for which the wanted number of shards is
enough makes their sizes near equal.

The packing itself needs only how many groups there are of each size. Sizes are
rounded up to steps of a 128th, so a few thousand numbers come to the driver however
many documents there are; which group of a size goes where is settled by counting
groups within hash buckets, spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import materialize

#: Bytes that each document takes besides its text.
ROW_BYTES = 16
#: Sizes are told apart to one part in so many.
SIZE_STEPS = 128


class RoomTree:
    """Shards by remaining room, in a height-balanced search tree.

    Finding the tightest shard that fits and changing its room take steps in
    proportion to the logarithm of the number of shards.
    """

    def __init__(self) -> None:
        self.root: _Node | None = None

    def tightest(self, size: int) -> tuple[int, int] | None:
        """The least (room, shard) with room for ``size``."""
        node, found = self.root, None
        while node:
            if node.key[0] >= size:
                node, found = node.left, node.key
            else:
                node = node.right
        return found

    def add(self, room: int, shard: int) -> None:
        self.root = _insert(self.root, (room, shard))

    def remove(self, room: int, shard: int) -> None:
        self.root = _remove(self.root, (room, shard))


@dataclass
class _Node:
    key: tuple[int, int]
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _turn(node: _Node, up: str, down: str) -> _Node:
    """Lifts the child on side ``up`` above its parent."""
    child = getattr(node, up)
    setattr(node, up, getattr(child, down))
    setattr(child, down, node)
    for n in (node, child):
        n.height = 1 + max(_height(n.left), _height(n.right))
    return child


def _balanced(node: _Node) -> _Node:
    node.height = 1 + max(_height(node.left), _height(node.right))
    for up, down in (("left", "right"), ("right", "left")):
        if _height(getattr(node, up)) > _height(getattr(node, down)) + 1:
            child = getattr(node, up)
            if _height(getattr(child, down)) > _height(getattr(child, up)):
                setattr(node, up, _turn(child, down, up))
            return _turn(node, up, down)
    return node


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.key:
        node.left = _insert(node.left, key)
    else:
        node.right = _insert(node.right, key)
    return _balanced(node)


def _remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        node.left = _remove(node.left, key)
    elif key > node.key:
        node.right = _remove(node.right, key)
    elif node.left is None or node.right is None:
        return node.left or node.right
    else:
        next_up = node.right
        while next_up.left:
            next_up = next_up.left
        node.key = next_up.key
        node.right = _remove(node.right, next_up.key)
    return _balanced(node)


@dataclass(frozen=True)
class Run:
    """``count`` groups of one size, from the ``first`` of that size on, in one shard."""

    size: int
    first: int
    count: int
    shard: int


def pack(sizes: Iterable[tuple[int, int]], shards: int, capacity: int) -> list[Run] | None:
    """Best-fit-decreasing packing of (size, how many); None if the shards don't suffice."""
    tree, opened, runs = RoomTree(), 0, []
    for size, count in sorted(sizes, reverse=True):
        first = 0
        while first < count:
            found = tree.tightest(size)
            if found:
                tree.remove(*found)
                room, shard = found
            elif opened < shards and size <= capacity:
                room, shard, opened = capacity, opened, opened + 1
            else:
                return None
            # It stays the tightest that fits for as many of this size as it can hold.
            taken = min(count - first, room // size)
            runs.append(Run(size, first, taken, shard))
            tree.add(room - taken * size, shard)
            first += taken
    return runs


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[Run]:
    """Packs into exactly the wanted shards with the least capacity that is enough.

    What is larger than an even share gets a shard of its own.
    """
    left, runs = dict(sizes), []
    total = sum(size * count for size, count in sizes)
    while shards > 1 and left and max(left) * shards >= total:
        size = max(left)
        count = left[size]
        runs.append(Run(size, dict(sizes)[size] - count, 1, shards - 1))
        left[size] -= 1
        left = {s: n for s, n in left.items() if n}
        total, shards = total - size, shards - 1
    if not left:
        return runs
    low, high = total // shards, 2 * (total // shards + max(left))
    while low + 1 < high:
        middle = (low + high) // 2
        low, high = (low, middle) if pack(left.items(), shards, middle) is not None else (middle, high)
    start = {run.size: run.first + 1 for run in runs}
    return runs + [
        Run(run.size, run.first + start.get(run.size, 0), run.count, run.shard)
        for run in pack(left.items(), shards, high)
    ]


def _size_step(size: Column) -> Column:
    """The size rounded up to a power of (1 + 1 / SIZE_STEPS)."""
    base = math.log1p(1 / SIZE_STEPS)
    return F.ceil(F.exp(F.ceil(F.log(size.cast("double")) / base) * base)).cast("long")


def numbered(df: DataFrame, group: str, keys: list[str], out: str) -> DataFrame:
    """Adds gapless numbers from 0 within each ``group``, in no special order.

    Rows are dealt by a hash of ``keys`` into as many buckets as the session has
    shuffle partitions, numbered within their bucket, and moved up by the counts
    of the buckets before it, so that a group with most of the rows is still
    numbered by many tasks. Rows with equal keys must be few or bounded.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket")
    counts = df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    starts = counts.select(group, "_bucket", (F.sum("_count").over(before) - F.col("_count")).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*keys)) - 1
    joined = df.withColumn("_within", within).join(starts, [group, "_bucket"])
    return joined.withColumn(out, F.col("_start") + F.col("_within")).drop("_bucket", "_within", "_start")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard and slot of every row: doc_id, size, text_crc32, shard, slot.

    Equal texts stay together, unless they are more than an even share: then they
    are dealt out in parts of about a quarter of it. A null text has no bytes. Repeated rows each get a
    slot; an empty table gives no rows. Only sizes and digests are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    )
    share = max(rows.agg(F.sum("size")).first()[0] or 0, 1) // shards
    # Copies are dealt over the parts of their group by a hash, so parts of one group are near equal.
    copies = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    large = copies.where(F.col("bytes") > share).select(
        "digest", F.ceil(F.col("bytes") / max(share, 1) * 4).cast("long").alias("parts")
    )
    # Groups above an even share: fewer than there are shards.
    rows = rows.join(F.broadcast(large), "digest", "left").withColumn(
        "part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("row"), "parts"))
    )
    groups = rows.groupBy("digest", "part").agg(_size_step(F.sum("size")).alias("step"))
    groups = materialize(numbered(groups, "step", ["digest", "part"], "nth"), "shards")
    # A few thousand steps at most: sizes up to 2^63 in steps of a 128th.
    sizes = [(r["step"], r["n"]) for r in groups.groupBy("step").agg(F.count(F.lit(1)).alias("n")).collect()]
    runs = [(r.size, r.first, r.first + r.count, r.shard) for r in pack_evenly(sizes, shards)] if sizes else []
    plan = docs.sparkSession.createDataFrame(runs, "step long, first long, after long, shard int")
    # A run ends with its size or fills a shard for it, so the plan has few more rows than steps and shards.
    placed = groups.join(
        F.broadcast(plan),
        (groups["step"] == plan["step"]) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("after")),
    ).select("digest", "part", "shard")
    found = rows.join(placed, ["digest", "part"]).select("doc_id", "size", "text_crc32", "shard", "row")
    return numbered(found, "shard", ["row"], "slot").drop("row")

"""A Merkle tree over a data set: one root for all rows, and a proof for each.

Every row is hashed to a leaf. Within a group (documents: their language) leaves stand
in the order of their ids, and runs of eight digests are hashed to their parent until
one is left. The groups' roots, in the order of the groups, are put together in the
same way. Who has the root can check any row by its proof: the digests that stand to
the left and right of its own in each run on the way up.

Digests are hexadecimal text of fixed width, so an aligned block of ``BLOCK`` of them is
one string. Its parents are hashes of fixed-width parts of it, and the siblings of a
digest are what flanks it. The digests that blocks end in are the leaves of the next
step. No step sees more than a block at once, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import materialize

FAN = 8
#: Digests in a block: two levels of the tree.
BLOCK = FAN * FAN
DIGEST = 64
RUN = FAN * DIGEST

_JOB = "manifest"
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes before it; ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda x, s: F.sha2(F.concat(s["left"], x, s["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the row's run up to the root's."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the tree's size.

    ``rows`` has tree, rank (what orders a tree), node and row. Sorted by range, every
    task numbers its own part, and counts of the parts give the places before it.
    """
    at = F.monotonically_increasing_id()  # the part's number in the upper bits, then the row's
    placed = materialize(rows.orderBy("tree", "rank", "node").withColumn("at", at), _JOB, "sorted")
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", F.sum("n").over(whole).alias("size"), (before - F.col("first")).alias("shift"))
    parts = materialize(parts, _JOB, "parts")
    place = (F.col("at") + F.col("shift")).alias("place")
    return placed.withColumn("part", F.shiftright("at", 33)).join(parts, ["tree", "part"]).select("tree", "size", place, "node", "row")


def _cut(digests: Column, start: Column, length: Column | int) -> Column:
    return F.substring(digests, (start + 1).cast("int"), F.lit(length).cast("int"))


def _parents(level: Column) -> Column:
    """The level above: a hash for each run of digests."""
    runs = F.sequence(F.lit(0), ((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_cut(level, i * RUN, RUN), 256)), "")


def _flanks(level: Column, i: Column) -> Column:
    """What stands beside digest ``i`` in its run."""
    start, inside = F.floor(i / FAN) * RUN, i % FAN * DIGEST
    after = _cut(level, start + inside + DIGEST, RUN - DIGEST - inside)
    return F.struct(_cut(level, start, inside).alias("left"), after.alias("right"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every step up to the trees' roots, each step written."""
    steps = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members")
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(members)
        blocks = blocks.withColumn("low", F.array_join("members.node", ""))
        # Every block of a larger tree goes up two levels; in the last one a tree ends where one digest is left.
        blocks = blocks.withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
        top = F.when(F.col("size") > FAN, _parents(F.col("high"))).otherwise(F.coalesce("high", "low"))
        blocks = materialize(blocks.withColumn("top", top).withColumn("last", F.col("size") <= BLOCK), _JOB, "blocks")
        steps.append(blocks)
        nodes = blocks.where("not last").select(
            "tree",
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("block").alias("place"),
            F.col("top").alias("node"),
            F.lit(None).cast("string").alias("row"),
        )
        if nodes.isEmpty():
            return steps


def _tops(steps: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    return reduce(DataFrame.union, [step.where("last").select("tree", "top") for step in steps])


def _descend(steps: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Every first node with its way to the root: tree, roots, row, node, proof.

    ``trees`` has for each tree what to hand down as ``roots`` and the ``proof`` from its root on.
    """

    def member(m: Column) -> Column:
        i = m["place"] % BLOCK
        low, high = _flanks(F.col("low"), i), _flanks(F.col("high"), F.floor(i / FAN))
        own = F.when(F.col("size") > FAN, F.array(low, high)).when(F.col("size") > 1, F.array(low))
        proof = F.concat(F.coalesce(own, F.array().cast(_PROOF)), F.col("proof"))
        return F.struct(m["place"].alias("place"), m["node"].alias("node"), m["row"].alias("row"), proof.alias("proof"))

    starts = trees.select("tree", F.lit(0).cast("long").alias("block"), F.lit(True).alias("last"), "roots", "proof")
    above = starts
    for blocks in reversed(steps):
        joined = blocks.join(above, ["tree", "block", "last"])
        found = joined.select("tree", "roots", F.inline(F.transform("members", member)))
        above = starts.union(found.select("tree", F.col("place").alias("block"), F.lit(False).alias("last"), "roots", "proof"))
    return found


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    key: str = "doc_id",
    others: dict[str, Column] | None = None,
) -> DataFrame:
    """For every row of ``docs``: its key, leaf, subroot (of its group), root, proof and ``others``.

    Groups go by their bytes, null first. Rows of one group go by ``key``, nulls first,
    and rows of one key by their leaf, so repeated rows have a place each. A null field
    counts as one, not as an empty text. An empty table gives no rows. Only the named
    columns are read.
    """
    others = others or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    row = F.struct(F.col(key).alias("key"), *(column.alias(f"other_{name}") for name, column in others.items()))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("rank"), row_digest(*map(F.col, fields)).alias("node"), row.alias("row"))
    groups = _climb(_numbered(materialize(leaves, _JOB, "leaves")))
    subroots = _tops(groups).select(
        F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("top").alias("node"), F.struct("tree").alias("row")
    )
    whole = _climb(_numbered(subroots))
    root = _tops(whole).select("tree", F.struct(F.col("top").alias("root")).alias("roots"), F.array().cast(_PROOF).alias("proof"))
    below = _descend(whole, root).select(
        F.col("row.tree").alias("tree"), F.struct(F.col("node").alias("subroot"), "roots.root").alias("roots"), "proof"
    )
    return _descend(groups, materialize(below, _JOB, "subroots")).select(
        F.col("row.key").alias(key),
        F.col("node").alias("leaf"),
        "roots.subroot",
        "roots.root",
        "proof",
        *(F.col("row")[f"other_{name}"].alias(name) for name in others),
    )

"""Texts with nearly the same words: components of documents linked by Jaccard similarity.

Comparing every text with every other is out of the question, so work goes from
cheap to exact:

1. Texts with equal shingle sets count as one.
2. Sets that share a bucket of minima may be similar; all others can't have a link
   but with a negligible chance (see ``shingles.buckets``).
3. The tokens of these candidates are ranked from the rarest. A set of which too many
   tokens are in no other candidate can't reach the threshold with anything, and goes.
4. In each bucket, sets are compared with the one whose tokens are the most common.
   What is linked so far forms the groups of a token-group matrix: the union of its
   members' rare tokens for each group.
5. If the rarest token that a set shares with a group is its i-th, the overlap with
   any member is at most the set's size less i. Only groups for which this bound
   reaches the threshold are opened. Of their sets, those whose parity bits differ too
   much to be similar are passed over, and the others compared one by one.

Links within a group that is connected already aren't needed, so a group of a
thousand variants costs about a thousand comparisons.

The result therefore names components only. It can't tell how many links a text has.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.components import connected_components
from changeflow.llm import shingles
from changeflow.session import materialize

_JOB = "near_copies"


def _signature(width: int, percent: int):
    @F.pandas_udf("size long, id binary, buckets array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles.tokens(text, width)
            rows.append(
                (len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None, shingles.buckets(found, percent))
            )
        return pd.DataFrame(rows, columns=["size", "id", "buckets"])

    return signature


def _token_list(width: int):
    @F.pandas_udf("tokens array<long>, parities array<long>")
    def token_list(texts: pd.Series) -> pd.DataFrame:
        found = [shingles.tokens(text, width) for text in texts]
        rows = [(tokens.view("i8"), shingles.parities(tokens)) for tokens in found]
        return pd.DataFrame(rows, columns=["tokens", "parities"])

    return token_list


def _similar(shared: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size + other - shared)


def _may_be_similar(percent: int) -> Column:
    """Whether the parity bits of sets a and b leave room for a link.

    They differ in at most as many bits as tokens, and similar sets in few tokens.
    """
    differing = sum(
        F.bit_count(F.col("a_parities")[k].bitwiseXOR(F.col("b_parities")[k])) for k in range(shingles.PARITIES // 64)
    )
    return (100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("b_size"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose sets are similar."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("a_tokens"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("b_tokens"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    compared = pairs.join(one, "a").join(two, "b")
    return compared.where(_similar(shared, F.size("a_tokens"), F.size("b_tokens"), percent)).select("a", "b")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, component_id.

    Two documents are linked if at least ``percent`` of the shingles of ``width`` words
    that either has are in both. ``component_id`` is the least id that links lead to.
    Null texts and texts without words have no shingles and are linked with nothing,
    and so are rows without an id. Repeated rows are repeated in the result.
    """
    texts = docs.select("doc_id", "text")
    signed = texts.select("doc_id", _signature(width, percent)(F.col("text")).alias("s"))
    signed = materialize(signed.select("doc_id", "s.*"), _JOB)
    classes = signed.where("id is not null").groupBy("id").agg(F.min("doc_id").alias("first"))
    classes = materialize(classes.where("first is not null"), _JOB)

    firsts = signed.join(classes.select(F.col("first").alias("doc_id"), "id"), ["doc_id", "id"]).dropDuplicates(["id"])
    buckets = firsts.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    buckets = materialize(buckets.join(shared.select("bucket"), "bucket"), _JOB)

    wanted = materialize(buckets.select("doc_id").distinct(), _JOB)
    sets = texts.join(wanted, "doc_id").select("doc_id", _token_list(width)(F.col("text")).alias("s")).select("doc_id", "s.*")
    sets = materialize(sets.dropDuplicates(["doc_id"]), _JOB)
    rare = materialize(_rare_tokens(sets, percent), _JOB)
    weights = rare.where("nth = 0").select("doc_id", "weight")
    buckets = materialize(buckets.join(weights, "doc_id"), _JOB)

    centres = buckets.groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("b"))
    pairs = buckets.join(centres, "bucket").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()
    links = materialize(_links(pairs, sets, percent), _JOB)
    links = links.unionByName(_links_between(rare, sets, links, percent))

    found = connected_components(links, _JOB).withColumnRenamed("node", "first")
    labels = classes.join(found, "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    return signed.join(labels, "id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest tokens that each set shares with another one: doc_id, size, token, rank.

    ``rank`` counts the set's tokens from 0, those of no other set first. It stops
    where no partner that lacks all tokens before could still reach the threshold.
    ``weight`` tells how common the set's tokens are; it stands with ``nth`` 0.
    """
    tokens = sets.select("doc_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    known = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    whole = Window.partitionBy("doc_id")
    ranked = tokens.join(known, "token").select(
        "doc_id",
        "size",
        "token",
        (F.row_number().over(whole.orderBy("sets", "token")) - 1).alias("nth"),
        F.count(F.lit(1)).over(whole).alias("found"),
        (F.sum(F.log("sets")).over(whole) / F.col("size")).alias("weight"),
    )
    rank = F.col("size") - F.col("found") + F.col("nth")
    return ranked.withColumn("rank", rank).where(100 * (F.col("size") - rank) >= percent * F.col("size")).drop("found")


def _links_between(rare: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between sets that ``links`` doesn't connect yet."""
    groups = connected_components(links, _JOB).withColumnRenamed("node", "doc_id")
    rare = rare.join(groups, "doc_id", "left").join(sets.select("doc_id", "parities"), "doc_id")
    rare = rare.select("token", "doc_id", "size", "rank", "parities", F.coalesce("component", "doc_id").alias("group"))
    rare = materialize(rare, _JOB)
    # Where just one set of a group has the token, its parity bits can keep the group closed.
    single = F.count(F.lit(1)) == 1
    matrix = rare.groupBy("token", "group").agg(
        F.min("rank").alias("least"),
        F.when(single, F.min("size")).alias("b_size"),
        F.when(single, F.min("parities")).alias("b_parities"),
    )

    def reachable(size: str, rank: str, other: str) -> Column:
        # The overlap is at most size - rank, and the union at least size + the other's rank.
        return 100 * (F.col(size) - F.col(rank)) >= percent * (F.col(size) + F.col(other))

    one = rare.select(
        F.col("token").alias("a_token"), F.col("doc_id").alias("a"), F.col("size").alias("a_size"),
        F.col("rank").alias("a_rank"), F.col("parities").alias("a_parities"), "group",
    )
    asked = matrix.withColumnRenamed("group", "asked")
    to_open = (
        (F.col("a_token") == F.col("token"))
        & (F.col("group") != F.col("asked"))
        & reachable("a_size", "a_rank", "least")
        & F.coalesce(_may_be_similar(percent), F.lit(True))
    )
    opened = one.join(asked, to_open).select("a_token", "a", "a_size", "a_rank", "a_parities", "asked")
    members = rare.select(
        "token", F.col("doc_id").alias("b"), F.col("size").alias("b_size"), F.col("rank").alias("b_rank"),
        F.col("parities").alias("b_parities"), "group",
    )
    both = (
        (F.col("a_token") == F.col("token"))
        & (F.col("asked") == F.col("group"))
        & reachable("a_size", "a_rank", "b_rank")
        & reachable("b_size", "b_rank", "a_rank")
        & _may_be_similar(percent)
    )
    pairs = opened.join(members, both).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return _links(pairs, sets, percent)

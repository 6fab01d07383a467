"""Graph analytics over the user-artist play graph.

The graph is bipartite: a user and an artist are linked when a row holds
both. Everything here works on the distinct (user, artist) edges; a shared account
with thousands of artists never falls to one task:

* components: min-label propagation alternating between the two sides;
* PageRank over the co-listening graph: the weights w(a, b) = shared users
  factor through the edges, so each step is two aggregations over edges;
* Jaccard neighbours: a user's artists are cut into lists of limited size, and each
  two lists meet in a task, which counts its pairs for many users before the shuffle.

Iterations write their small state (one row per node) to the shared folder,
which keeps lineage short and lets a lost executor recompute one step only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.components import connected_components
from changeflow.functions.ordering import with_positions
from changeflow.session import bucketed, materialize

DAMPING = 0.85
# Above this many edges, iterative jobs bucket the edges by user and by artist;
# below it the step joins broadcast their small sides and bucketing only costs.
BUCKET_EDGES = 10_000_000


def _edge_tables(table: DataFrame, job: str, bucket_edges: int) -> tuple[DataFrame, DataFrame, bool]:
    """The distinct edges written once, as (keyed by user, keyed by artist, bucketed?)."""
    plays = materialize(play_edges(table), job, "edges")
    if plays.count() <= bucket_edges:
        return plays, plays, False
    return bucketed(plays, job, "edges_by_user", ["u"]), bucketed(plays, job, "edges_by_artist", ["a"]), True


def play_edges(table: DataFrame, user: str = "usuario", artist: str = "artista") -> DataFrame:
    """Distinct (user, artist) pairs of rows holding both."""
    return (
        table.where(F.col(user).isNotNull() & F.col(artist).isNotNull())
        .select(F.col(user).alias("u"), F.col(artist).alias("a"))
        .distinct()
    )


# --- connected components ------------------------------------------------------------


def components(table: DataFrame) -> DataFrame:
    """Connected groups of users and artists: ``node_type, name, component, component_size``.

    Node names are ``'u:'+user`` and ``'a:'+artist``; a component is named by
    its smallest node name. A node without a link is a component of its own.
    """
    user, artist = F.concat(F.lit("u:"), "usuario"), F.concat(F.lit("a:"), "artista")
    found = connected_components(table.select(user.alias("a"), artist.alias("b")))
    users = table.select(F.lit("user").alias("node_type"), F.col("usuario").alias("name"), user.alias("node"))
    artists = table.select(F.lit("artist").alias("node_type"), F.col("artista").alias("name"), artist.alias("node"))
    nodes = users.unionByName(artists).where(F.col("name").isNotNull()).distinct()
    labels = nodes.join(found, "node", "left").select(
        "node_type", "name", F.coalesce("component", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node_type", "name", F.col("label").alias("component"), "component_size"
    )


# --- PageRank on the co-listening graph ----------------------------------------------------


def pagerank(
    table: DataFrame, steps: int = 20, damping: float = DAMPING, bucket_edges: int = BUCKET_EDGES
) -> DataFrame:
    """PageRank of artists linked by shared users (weight = number of shared users).

    With A(u) the artists of user u and L(a) the users of artist a:
    W(a) = sum over u in L(a) of (|A(u)| - 1), and the weighted in-flow of b is
    sum over u in L(b) of S(u) - |L(b)| r(b) / W(b), where S(u) = sum over
    a in A(u) of r(a) / W(a). Artists with W = 0 spread their rank evenly.

    Such an artist's users play no other artist, so it receives no in-flow:
    each step gives every one of the n_d of them (1 - d)/N + d D/N, and the
    mass D they hold follows D' = n_d ((1 - d) + d D) / N without a job.
    """
    # the edges are read every step, keyed by artist and by user; a large edge
    # set is written in both bucketings (and the ranks bucketed by artist), so
    # the steps shuffle only per-artist and per-user sums
    by_user, by_artist, large = _edge_tables(table, "pagerank", bucket_edges)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return bucketed(df, "pagerank", name, ["a"]) if large else materialize(df, "pagerank", name)

    deg_u = by_user.groupBy("u").agg(F.count(F.lit(1)).alias("du"))
    weights = keep(
        by_user.join(deg_u, "u").groupBy("a").agg(F.sum(F.col("du") - 1).alias("W"), F.count(F.lit(1)).alias("La")),
        "weights",
    )
    n = weights.count()
    n_dangling = weights.where(F.col("W") == 0).count()
    dangling = n_dangling / n
    ranks = weights.withColumn("r", F.lit(1.0 / n))
    for step in range(1, steps + 1):
        share = ranks.where(F.col("W") > 0).select("a", (F.col("r") / F.col("W")).alias("x"))
        s_u = by_artist.join(share, "a").groupBy("u").agg(F.sum("x").alias("s"))
        inflow = by_user.join(s_u, "u").groupBy("a").agg(F.sum("s").alias("t"))
        own = F.when(F.col("W") > 0, F.col("La") * F.col("r") / F.col("W")).otherwise(F.lit(0.0))
        new = ranks.join(inflow, "a", "left").select(
            "a",
            "W",
            "La",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce("t", F.lit(0.0)) - own + F.lit(dangling / n))
            ).alias("r"),
        )
        # one written step keeps the plan of the next step short
        ranks = keep(new, f"ranks_{step}")
        dangling = n_dangling * ((1 - damping) + damping * dangling) / n
    return ranks.select(F.col("a").alias("artista"), F.col("r").alias("pagerank"))


# --- Jaccard neighbours -----------------------------------------------------------------------

#: About how many of a user's artists stand in one list.
LIST_SIZE = 256
#: The most lists that a user's artists are cut into; beyond that the lists get longer.
MOST_LISTS = 64
#: About how many pairs a task counts, each once for every user who shares it.
TASK_PAIRS = 2_000_000


def _lists(edges: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Each user's artists in lists: u, list (its number), group (of users), found; and how many
    tasks it takes to count their pairs.

    A user with up to ``size`` artists has one list and is a group of their own. All others have
    equally many lists, and an artist is in the list of the same number for each of them.
    """
    degrees = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    total = degrees.agg(F.sum(F.col("n") * F.col("n") / 2).alias("pairs"), F.max("n").alias("most")).first()
    # Lists are small beside the pairs that they make, so their bytes don't tell how many tasks it takes.
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil((total.pairs or 0) / TASK_PAIRS))
    most = min(MOST_LISTS, math.ceil((total.most or 1) / size))
    groups = math.ceil(tasks / (most * (most + 1) / 2))
    many, user = F.col("n") > size, F.xxhash64("u")
    number = F.when(many, F.pmod(F.xxhash64("idx"), F.lit(most))).otherwise(0).alias("list")
    group = F.when(many, F.pmod(user, F.lit(groups))).otherwise(user).alias("group")
    numbered = edges.join(degrees, "u").select("u", number, group, F.struct("idx", "la").alias("artist"))
    return numbered.groupBy("u", "list", "group").agg(F.collect_list("artist").alias("found")), tasks


def shared_listeners(edges: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """How many users two artists share, for all that share any: x, y (their idx, x < y), shared
    and listeners (the sum of both artists' la). An idx is below 2**31.

    Any two lists of a user meet under a key of their own, so a user with very many artists
    is spread over the cluster. Tasks count their pairs before shuffling them. The same two lists
    of users with many artists meet in the same task, since they share most of their pairs.
    """
    lists, tasks = _lists(edges, size)
    lists = materialize(lists, "jaccard_neighbours", "lists")
    lower = lists.select("u", "group", F.col("list").alias("p"), F.col("found").alias("xs"))
    upper = lists.select("u", "group", F.col("list").alias("q"), F.col("found").alias("ys"))
    met = lower.join(upper, ["u", "group"]).where("p <= q").select("group", "p", "q", "xs", "ys")
    met = met.repartition(tasks, "group", "p", "q").select("p", "q", F.explode("xs").alias("x"), "ys")
    pairs = met.select("p", "q", "x", F.explode("ys").alias("y"))
    x, y = F.col("x.idx"), F.col("y.idx")
    # Inside one list each pair comes up twice.
    pairs = pairs.where((F.col("p") < F.col("q")) & (x != y) | (x < y))
    # Both numbers in one long: tasks add up pairs much faster by one plain number than by two rows.
    pair = F.shiftleft(F.least(x, y), 32).bitwiseOR(F.greatest(x, y))
    counted = pairs.select(pair.alias("pair"), (F.col("x.la") + F.col("y.la")).alias("listeners"))
    counted = counted.groupBy("pair").agg(F.count(F.lit(1)).alias("shared"), F.max("listeners").alias("listeners"))
    return counted.select(
        F.shiftright("pair", 32).alias("x"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("y"), "shared", "listeners"
    )


def jaccard_neighbours(table: DataFrame, k: int = 10, list_size: int = LIST_SIZE) -> DataFrame:
    """For each artist, the ``k`` artists whose listener sets overlap most.

    Order: Jaccard descending, shared users descending, name ascending. Rows without a
    user or artist don't count; an artist that shares no user has no rows.
    """
    edges = materialize(play_edges(table), "jaccard_neighbours", "edges")
    sizes = edges.groupBy("a").agg(F.count(F.lit(1)).alias("la"))
    # Numbers in the order of the names stand for them while pairs are counted.
    artists = materialize(with_positions(sizes, [F.col("a").asc()], out="idx", sort_result=False), "jaccard_neighbours", "artists")
    pairs = shared_listeners(edges.join(artists, "a").select("u", "idx", "la"), list_size)
    jaccard = F.col("shared") / (F.col("listeners") - F.col("shared"))
    ways = F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b")), F.struct(F.col("y").alias("a"), F.col("x").alias("b")))
    scored = pairs.select(F.inline(ways), "shared", jaccard.alias("jaccard"))
    order = Window.partitionBy("a").orderBy(F.desc("jaccard"), F.desc("shared"), "b")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = [artists.select(F.col("idx").alias(key), F.col("a").alias(name)) for key, name in (("a", "artista"), ("b", "other"))]
    return best.join(names[0], "a").join(names[1], "b").select("artista", "rank", "other", "shared", "jaccard")

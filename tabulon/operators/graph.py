"""Friend-graph operators on edge DataFrames.

Edges are ``(src, dst)`` string pairs. No edge set reaches the driver (only
the bounded hot-key lists of the skew-safe joins): neighbour lists are
joined, never gathered, except a member's own out-list, which is no longer
than the single input row it came from. Joins on a vertex use
:func:`tabulon.operators.skew.hot_key_join`, because a few popular members
are listed by very many others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.reach import BLOCK_LINKS, LETTERS, block_links, next_hop, reached
from tabulon.operators.skew import hot_key_join, sampled_counts
from tabulon.session import checkpoint_root

# Paths of two links that one task expands, and tasks that share those of one vertex.
TASK_PATHS = 1_000_000
PATH_SLICES = 16
# Vertices and links that one task of a PageRank round holds.
TASK_LINKS = 500_000
# Blocks of vertices (at least) and slices of their sketches that reach estimates are dealt into,
# and the links, counted at both ends, of one block and (in small graphs) of one task.
REACH_BLOCKS = 8
REACH_SLICES = 16
BLOCK_WAYS = 16_000_000
REACH_WAYS = 20_000


def attach_by_vertex(edges: DataFrame, side: DataFrame, vertex_col: str, how: str = "inner") -> DataFrame:
    """Join ``side`` (one row per vertex, key ``vertex_col``) onto ``edges``.

    Edge counts per vertex in a sample of the edges pick the hot vertices;
    see ``hot_key_join``.
    """
    return hot_key_join(edges, side, vertex_col, sampled_counts(edges, vertex_col), "n", how)


def mutual_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Unordered pairs ``(a, b)``, ``a < b``, with an edge each way.

    One aggregate on the ordered pair, recording which directions occur; no
    self-join of the edge list.
    """
    e = edges.filter(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("a"),
        F.greatest(src, dst).alias("b"),
        (F.col(src) < F.col(dst)).alias("_fwd"),
    )
    both = e.groupBy("a", "b").agg(F.min("_fwd").alias("_lo"), F.max("_fwd").alias("_hi"))
    return both.filter(F.col("_lo") != F.col("_hi")).select("a", "b")


def two_hop_counts(direct: DataFrame) -> DataFrame:
    """Per source ``u``: ``num_friends`` and ``num_friends_of_friends``.

    ``direct`` holds distinct ``(src, dst)`` edges without self-loops. A
    friend-of-friend ``w`` of ``u`` is reached by some ``u -> v -> w``, with
    ``w`` neither ``u`` nor a direct friend of ``u``. Each member's out-list is
    attached to the edges pointing at it (skew-safe), expanded, and tagged
    against the direct edges in one aggregate on ``(u, w)``. The number of
    paths is counted first and sets the number of tasks, so that a task's share
    stays the same however large the graph is.
    """
    ends = direct.select(F.explode(F.array(
        F.struct(F.col("src").alias("v"), F.lit(0).alias("ins"), F.lit(1).alias("outs")),
        F.struct(F.col("dst").alias("v"), F.lit(1).alias("ins"), F.lit(0).alias("outs")),
    )).alias("end"))
    degrees = ends.groupBy("end.v").agg(F.sum("end.ins").alias("ins"), F.sum("end.outs").alias("outs"))
    paths = degrees.agg(F.sum(F.col("outs") * (F.col("ins") + 1))).first()[0] or 0
    tasks = ceil((paths + 1) / TASK_PATHS)
    outs = direct.groupBy(F.col("src").alias("mid")).agg(F.collect_list("dst").alias("_outs"))
    hops = attach_by_vertex(direct.select(F.col("src").alias("u"), F.col("dst").alias("mid")), outs, "mid")
    second = hops.repartition(tasks, "u", "mid").select("u", F.explode("_outs").alias("w"), F.lit(0).alias("_direct")).filter(
        F.col("w") != F.col("u")
    )
    first = direct.select(F.col("src").alias("u"), F.col("dst").alias("w"), F.lit(1).alias("_direct"))
    # All of u's paths meet in a few tasks: one would be too few for a member with very many friends.
    pairs = first.unionByName(second).withColumn("_slice", F.pmod(F.xxhash64("w"), F.lit(PATH_SLICES)))
    tagged = pairs.repartition(tasks, "u", "_slice").groupBy("u", "_slice", "w").agg(F.max("_direct").alias("_direct"))
    per_u = tagged.groupBy("u").agg(
        F.count_if(F.col("_direct") == 1).cast("bigint").alias("num_friends"),
        F.count_if(F.col("_direct") == 0).cast("bigint").alias("num_friends_of_friends"),
    )
    return per_u.filter(F.col("num_friends") > 0)


def _large_star(edges: DataFrame, held: list[DataFrame]) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.min("v").alias("_minv"), F.count(F.lit(1)).alias("_deg"))
    # Kept for the round: the hot-key check and the join read it once.
    mins = mins.select("u", F.least("u", "_minv").alias("_m"), "_deg").persist(StorageLevel.MEMORY_AND_DISK)
    held.append(mins)
    joined = hot_key_join(sym, mins.select("u", "_m"), "u", mins.select("u", "_deg"), "_deg")
    out = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("_m").alias("y"))
    return _normalise(out)


def _small_star(edges: DataFrame, held: list[DataFrame]) -> DataFrame:
    # Each edge keyed by its larger end, valued by its smaller end.
    oriented = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("_m"), F.count(F.lit(1)).alias("_deg"))
    mins = mins.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(mins)
    joined = hot_key_join(oriented, mins.select("u", "_m"), "u", mins.select("u", "_deg"), "_deg")
    out = joined.select(F.col("v").alias("x"), F.col("_m").alias("y")).unionByName(
        mins.select(F.col("u").alias("x"), F.col("_m").alias("y"))
    )
    return _normalise(out)


def _normalise(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b``; self-loops dropped."""
    return (
        pairs.filter(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component of ``edges`` is a star around its smallest vertex.

    With edges stored as ``(a, b)``, ``a < b``, that holds exactly when no
    vertex is the larger end of two edges and no vertex is both a smaller
    and a larger end. One aggregate per vertex and one global check.
    """
    ends = edges.select(F.col("a").alias("v"), F.lit(1).alias("_lo"), F.lit(0).alias("_hi")).unionByName(
        edges.select(F.col("b").alias("v"), F.lit(0).alias("_lo"), F.lit(1).alias("_hi"))
    )
    per_vertex = ends.groupBy("v").agg(F.sum("_lo").alias("_lo"), F.sum("_hi").alias("_hi"))
    bad = per_vertex.filter((F.col("_hi") > 1) | ((F.col("_hi") > 0) & (F.col("_lo") > 0)))
    return bad.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst``
    (direction ignored; edges to unknown vertices must already be removed).
    Uses alternating large-star and small-star rounds (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014): each round is a
    few aggregates and joins, and the edge set is checkpointed to the shared
    checkpoint folder after every round so lineage stays short and a lost
    executor only repeats the current round. The rounds stop exactly when
    every component is a star around its smallest vertex, which the
    algorithm reaches; each vertex's label is then its star's centre.

    Output: ``id``, ``component_id`` and ``component_size``.
    """
    checkpoint_root(vertices.sparkSession)
    current = _normalise(edges.select(F.col("src").alias("x"), F.col("dst").alias("y"))).checkpoint()
    while not _is_star_forest(current):
        held: list[DataFrame] = []
        current = _small_star(_large_star(current, held), held).checkpoint()
        for frame in held:
            frame.unpersist()
    # In a star forest each non-centre vertex has exactly one edge, to its
    # centre.
    centre = current.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("_c"))
    labelled = vertices.join(centre, "id", "left").select(
        "id", F.coalesce(F.least("_c", "id"), F.col("id")).alias("component_id")
    )
    # Read for the sizes and for the join, and the sizes twice.
    labelled = labelled.checkpoint()
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    out = hot_key_join(labelled, sizes, "component_id", sizes, "component_size")
    return out.select("id", "component_id", F.col("component_size").cast("bigint").alias("component_size"))


def page_rank(links: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """Influence of each vertex: ``id``, ``num_in`` (links to it) and ``rank``; the ranks sum to 1.

    ``links`` has one row per vertex: ``id`` and ``outs``, the distinct
    vertices it links to; short ids, such as numbers, keep the rounds small.
    The rank of a vertex without links is shared by all. The links are dealt
    out by vertex once and stay where they are: each round moves only ranks. It
    sends them along the links, combines them per task before the shuffle, and
    is checkpointed. The rounds stop when the sum of all further changes is
    proven to be less than ``error`` of the smallest rank possible, so every
    rank is that accurate.
    """
    checkpoint_root(links.sparkSession)
    n, idle, size = links.agg(F.count(F.lit(1)), F.count_if(F.size("outs") == 0), F.sum(F.size("outs") + 1)).first()
    if not n:
        return links.select("id", F.lit(0).cast("bigint").alias("num_in"), F.lit(0.0).alias("rank"))
    num_in = links.select(F.explode("outs").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("num_in"))
    placed = links.repartition(ceil(size / TASK_LINKS), "id").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()  # Only links already in place are joined where they are.
    ranks, idle = links.select("id", F.lit(1.0 / n).alias("rank")), idle / n
    own = F.struct("id", F.lit(0.0).alias("sent"), F.col("rank").alias("old"), (F.size("outs") == 0).alias("idle"))
    share = F.col("rank") / F.size("outs")
    out = F.transform("outs", lambda v: F.struct(v.alias("id"), share.alias("sent"), F.lit(0.0).alias("old"), F.lit(False).alias("idle")))
    while True:
        base = (1 - damping + damping * idle) / n
        ranks = (
            placed.join(ranks.select("id", "rank"), "id")
            .select(F.inline(F.concat(F.array(own), out)))
            .groupBy("id")
            .agg((F.lit(base) + F.lit(damping) * F.sum("sent")).alias("rank"), F.sum("old").alias("old"), F.max("idle").alias("idle"))
            .checkpoint()
        )
        change, idle = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum(F.when(F.col("idle"), F.col("rank")).otherwise(0.0))).first()
        if change * damping / (1 - damping) <= error * (1 - damping) / n:
            placed.unpersist()
            return ranks.join(num_in, "id", "left").select("id", F.coalesce("num_in", F.lit(0).cast("long")).alias("num_in"), "rank")


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct links ``(a, b)``, ``a < b``, of the ``edges(src, dst)`` in either direction; none to itself."""
    return _normalise(edges.select(F.col("src").alias("x"), F.col("dst").alias("y")))


def triangle_counts(links: DataFrame) -> DataFrame:
    """``(id, num_links, num_triangles)`` for each end of the undirected ``links(a, b)``.

    Vertices are numbered from those with the fewest links to those with the
    most, and every link points to the higher number. No vertex then has more
    than about the square root of twice all links to look through, however
    popular it is; a triangle is found once, at the link between its two least
    popular ends. Its third corner has the highest number, so a link is sent
    only the numbers above its own.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("num_links"))
    # Checkpointed, as numbers given anew could differ.
    degrees = degrees.orderBy("num_links", "id").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = links
    for end in ("a", "b"):
        numbers, counts = degrees.select(F.col("id").alias(end), F.col("number").alias(f"n_{end}")), degrees.select(F.col("id").alias(end), F.col("num_links").alias("n"))
        numbered = hot_key_join(numbered, numbers, end, counts).drop(end)
    pointed = numbered.select(F.least("n_a", "n_b").alias("src"), F.greatest("n_a", "n_b").alias("dst"))
    outs = pointed.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("outs")).checkpoint()
    pairs = outs.select("src", "outs", F.posexplode("outs").alias("at", "dst")).where(F.col("at") + 1 < F.size("outs"))
    pairs = pairs.select("src", "dst", F.slice("outs", F.col("at") + 2, F.size("outs")).alias("above"))
    pairs = attach_by_vertex(pairs, outs.toDF("dst", "outs_dst"), "dst")
    third = F.explode(F.array_intersect("above", "outs_dst"))
    corners = pairs.select("src", "dst", third.alias("third")).select(F.explode(F.array("src", "dst", "third")).alias("number"))
    triangles = corners.groupBy("number").agg(F.count(F.lit(1)).alias("num_triangles"))
    return degrees.join(triangles, "number", "left").select("id", "num_links", F.coalesce("num_triangles", F.lit(0).cast("long")).alias("num_triangles"))


def reach_estimates(links: DataFrame, hops: int, precision: int = 11) -> DataFrame:
    """``(id, hops, num_reached)``: about how many others each vertex reaches over 1 to ``hops`` links.

    ``links(a, b)`` has each undirected link between two numbered vertices once.
    Each vertex keeps a sketch of the vertices within reach; no path is ever
    written down. The links are dealt out by blocks of vertices once and stay
    where they are. Per hop, a sketch travels once to every block that holds a
    neighbour, not once per link. Slices of the sketches are handled apart, so
    few blocks make many tasks. The standard error is about 1.04 over the square
    root of 2 to the ``precision``.
    """
    checkpoint_root(links.sparkSession)
    width = (1 << precision) // REACH_SLICES
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).checkpoint()
    size = 2 * links.count()
    blocks = max(REACH_BLOCKS, ceil(size / BLOCK_WAYS))
    tasks = min(blocks * REACH_SLICES, ceil((size + 1) / REACH_WAYS))
    ways = links.toDF("near", "far").unionByName(links.toDF("far", "near"))
    block, other = (F.pmod(F.xxhash64(end), F.lit(blocks)).cast("int") for end in ("near", "far"))
    held = ways.select(block.alias("block"), other.alias("other"), "near", "far").groupBy("block").applyInPandas(block_links, BLOCK_LINKS)
    sliced = held.checkpoint().withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(REACH_SLICES - 1))))
    placed = sliced.repartition(tasks, "block", "slice").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()  # Only links already in place are joined where they are.

    def spread(last: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda own, came: next_hop(own.iloc[0], dict(zip(came["sender"], came["sketches"])), width, precision, last)

    letters, sums = links.sparkSession.createDataFrame([], LETTERS), []
    for hop in range(hops + 1):
        came = letters.where(F.col("sender").isNotNull()).groupBy("block", "slice")
        read, letters = letters, placed.groupBy("block", "slice").cogroup(came).applyInPandas(spread(hop == hops), LETTERS)
        letters = letters.persist(StorageLevel.MEMORY_AND_DISK)
        own = letters.where(F.col("sender").isNull()).select("block", F.lit(hop).alias("hops"), "ids", "sums", "zeros")
        sums.append(own.checkpoint())
        read.unpersist()
    for frame in (letters, placed):
        frame.unpersist()
    all_sums = reduce(DataFrame.unionByName, sums[1:])
    return all_sums.groupBy("block", "hops").applyInPandas(lambda own: reached(own, precision), "id long, hops int, num_reached long")

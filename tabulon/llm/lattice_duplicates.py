"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random onto groups of eight dimensions, and each group
is decoded to the nearest point of the E8 lattice, the densest packing there
is: its cells are rounder than those of a grid, so close vectors share one more
often. A vector also enters the neighbouring cells that it lies closest to, and
all of this happens in several independent tables. Vectors that meet in a cell
are compared by cosine.

A cell passes on a forest of its links, not all pairs. Linked vectors form
components, and every link lies within one, so links are counted there. Equal
vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.tiles import in_tiles
from tabulon.llm.vector_search import padded
from tabulon.operators.graph import connected_components
from tabulon.operators.skew import hot_key_join
from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file

SIMILARITY = 0.98
# A pair at a cosine of 0.98 meets in one table with probability 0.97, in none of them with 0.001.
TABLES = 2
# Lattice points per table, and the width of a cell for unit vectors.
POINTS, WIDTH = 2, 1.5
# Neighbouring cells that a vector enters besides its own.
NEIGHBOURS = 8
# Vectors on each side of a tile.
TILE_VECTORS = 512
_SEED = 20_240


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead from a cell to its neighbours."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), (s, t)) in zip(pairs, product(combinations(range(8), 2), product((1, -1), repeat=2))):
        row[i], row[j] = s, t
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.vstack((pairs, halves[(halves < 0).sum(1) % 2 == 0]))


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    off = x - near
    rows, worst = np.arange(len(x)), np.abs(off).argmax(1)
    step = np.where(off[rows, worst] < 0, -1.0, 1.0) * (near.sum(1) % 2 != 0)
    near[rows, worst] += step
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers.

    The lattice is the integer points with an even sum, and the same shifted by a half.
    """
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray) -> np.ndarray:
    """Hashes of the cells that each unit vector enters: its own and its closest neighbours', per table."""
    draw, steps = np.random.default_rng(_SEED), lattice_steps()
    cells = []
    for _ in range(TABLES):
        at = units @ draw.normal(size=(units.shape[1], 8 * POINTS)) / WIDTH
        points = [lattice_point(at[:, i : i + 8]) for i in range(0, 8 * POINTS, 8)]
        own = np.concatenate(points, 1)
        # How far a vector leans towards each neighbour.
        lean = np.concatenate([(at[:, 8 * i : 8 * i + 8] - p) @ steps.T for i, p in enumerate(points)], 1)
        closest = np.argpartition(-lean, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        # Hashes are linear in the point, so a step adds its own hash. Twice a coordinate is an integer.
        factors = draw.integers(-(2**63), 2**63 - 1, 8 * POINTS, dtype=np.int64) | 1
        step_hash = np.concatenate([(2 * steps).astype(np.int64) @ f for f in factors.reshape(POINTS, 8)])
        here = (2 * own).astype(np.int64) @ factors
        cells.append(np.column_stack((here, here[:, None] + step_hash[closest])))
    return np.concatenate(cells, 1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero."""
    # The largest entry goes first, as the square of a very large or small one isn't a number.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _units(vectors: pa.ListArray) -> np.ndarray:
    return unit_rows(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            cells = lattice_cells(_units(batch.column("vector")))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * cells.shape[1])
            packed = pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label_key"), packed], ["node", "label_key", "cells"])


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the graph with the symmetric adjacency matrix ``near``."""
    links = []
    left = near.sum(1) > near.diagonal()
    while left.any():
        waiting = [int(np.argmax(left))]
        left[waiting] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & left).tolist()
            left[found] = False
            links += [(at, other) for other in found]
            waiting += found
    return links


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Members of one or more tiles, the number of each one's tile, and the cosine of every pair.

    Small tiles are taken together, as many as one large tile has room for.
    """
    for batch in batches:
        tiles = batch.column("members")
        ends = np.concatenate(([0], np.cumsum(tiles.value_lengths().to_numpy())))
        begin = 0
        while begin < len(tiles):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + 2 * TILE_VECTORS, "right")) - 1)
            members = tiles.slice(begin, end - begin).flatten()
            units = _units(members.field("vector"))
            yield members, np.repeat(np.arange(end - begin), np.diff(ends[begin : end + 1])), units @ units.T
            begin = end


def _cell_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for members, tile, cosine in _tiles(batches):
        label = members.field("label_key").to_numpy()
        links = forest((cosine >= similarity) & (tile[:, None] == tile) & (label[:, None] == label))
        if links:
            node, ends = members.field("node"), np.array(links)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(ends[:, 0])), node.take(pa.array(ends[:, 1]))], ["src", "dst"])


def _link_counts(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for members, tile, cosine in _tiles(batches):
        side, copies = members.field("side").to_numpy(), members.field("copies").to_numpy()
        # A tile of two blocks counts the links between them, a tile of one those within it.
        double = np.bincount(tile, side)[tile] > 0
        near = (cosine >= similarity) & (tile[:, None] == tile) & (~double | (side[:, None] != side))
        np.fill_diagonal(near, False)
        yield pa.RecordBatch.from_arrays([members.field("node"), pa.array(near @ copies)], ["node", "links"])


def _gathered(members: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return members.groupBy(key, "tile").agg(F.collect_list(F.struct(*columns)).alias("members")).select("members")


def comparable(vector: Column) -> Column:
    """``vector`` as doubles; NULL if it is zero or has a missing or non-finite entry."""
    number = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd & F.exists(number, lambda x: x != 0), number)


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and components of near-duplicate ``vectors(id, label, vector)``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``similarity``. Output, one row per input row: ``id``, ``n_links``
    (other rows linked directly) and ``component_id`` (the smallest ``id`` that
    links lead to, its own included). Rows without a label, and vectors that
    are NULL, zero or have missing or non-finite entries, have no links.
    Shorter vectors count as padded with zeros. Rows that repeat an ``id`` are
    vectors of their own.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select("id", "label", comparable(F.col("vector")).alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    vectors = vectors.withColumn("vector", padded(F.col("vector"), width))
    # 128 bits that stand for the label and the vector.
    mark = F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "label", "vector")))
    rows = vectors.select("id", F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), mark).alias("mark"))
    nodes = (
        vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), F.xxhash64("label").alias("label_key"), mark.alias("mark"), "id", "copies", "vector")
        .checkpoint()
    )
    cells = nodes.select("node", "label_key", "vector").mapInArrow(_with_cells, "node long, label_key long, cells array<long>")
    entries = cells.select("node", F.explode(F.array_distinct("cells")).alias("cell"), "label_key")
    entries = entries.select("node", F.xxhash64("cell", "label_key").alias("cell")).checkpoint()
    met = in_tiles(entries, "cell", "node", TILE_VECTORS).join(nodes.select("node", "label_key", "vector"), "node")
    links = _gathered(met, "cell", ["node", "label_key", "vector"]).mapInArrow(
        lambda batches: _cell_links(batches, similarity), "src long, dst long"
    ).distinct().checkpoint()

    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, links).select(F.col("id").alias("node"), "component_id").checkpoint()
    pairs = in_tiles(groups, "component_id", "node", TILE_VECTORS).join(nodes.select("node", "copies", "vector"), "node")
    counted = _gathered(pairs, "component_id", ["node", "side", "copies", "vector"]).mapInArrow(
        lambda batches: _link_counts(batches, similarity), "node long, links long"
    ).groupBy("node").agg(F.sum("links").alias("links"))
    first = groups.join(nodes.select("node", "id"), "node").groupBy("component_id").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.checkpoint()
    joined = hot_key_join(groups, first, "component_id", first).select("node", "first").join(counted, "node")
    found = nodes.join(joined, "node", "left").select(
        "mark", "copies",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("first", "id").alias("component_id"),
    ).checkpoint()
    result = hot_key_join(rows, found.drop("copies"), "mark", found, "copies", "left")
    return result.select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label; the first of a component is ``kept``."""
    table = spark.read.parquet(table_file(data_dir, "embeddings"))
    found = linked_vectors(table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))
    return found.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", "vec_id")

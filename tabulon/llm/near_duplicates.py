"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is the weighted set of its five-word shingles; a shingle's weight is
how often it occurs. Hashed darts are thrown into the region of each element
(one cell per unit of weight) in order of rising rank, and every signature
coordinate keeps its earliest dart. Two texts agree on a coordinate with
probability equal to their weighted Jaccard similarity, and the work grows
with the text length plus the signature length, not with their product.

Texts with equal words are collapsed first. The others meet in the buckets of
their signature bands. A bucket doesn't emit its pairs: it links its members
by a maximum spanning forest over the signature estimates, and large buckets
are cut into tiles, so each task's memory is bounded. Every link is then
verified on the shingles themselves, and linked texts form classes. Where a
link fails, another pair of texts may still join the two classes: classes with
failed links between them are compared text by text, on the shingles too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, 21 bands of 6 rows miss a pair with probability 0.002.
BANDS, ROWS = 21, 6
COORDINATES = BANDS * ROWS
# Estimates have a standard error of 0.036 here; links above this are verified.
ESTIMATE_FLOOR = SIMILARITY - 0.12
# Members of a bucket that one tile compares with one another or with as many others.
TILE_TEXTS = 512
# The same for texts that are compared on their shingles, which takes longer.
COMPARED_TEXTS = 64
# Bytes of packed cells that one side of such a tile holds, on average.
TILE_BYTES = 1 << 23

_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, 0x9E3779B97F4A7C15, _U)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each blank-separated word, in order.

    Long texts are hashed in slices cut at blanks, so the extra memory
    doesn't grow with them.
    """
    data, out, begin = text.encode(), [], 0
    while begin < len(data):
        end = begin + _SLICE
        if end < len(data):
            while end < len(data) and not _BLANK[data[end]]:
                end += 1
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - begin, begin)
        begin = end
        inside = np.concatenate(([False], ~_BLANK[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        letters = part[inside[1:-1]].astype(_U) + _U(1)
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        out.append(mix(np.add.reduceat(letters * _powers(int(lengths.max()))[place], first)))
    return np.concatenate(out) if out else np.empty(0, _U)


def shingle_cells(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the unit cells of a text's weighted shingle set.

    The k-th occurrence of a shingle is its k-th cell. A text of fewer than
    five words is one shingle.
    """
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    shingles = np.zeros(n, _U)
    for i in range(width):
        shingles = shingles * _U(0xD1342543DE82EF95) + words[i : i + n]
    shingles = np.sort(mix(shingles))
    index = np.arange(n)
    start = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    occurrence = index - np.maximum.accumulate(np.where(start, index, 0))
    return np.sort(mix(shingles + occurrence.astype(_U) * _U(0xA0761D6478BD642F)))


def dart_signature(cells: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """For each of ``size`` coordinates, the id of the earliest dart thrown into ``cells``.

    A cell's darts arrive as a Poisson process in rank that depends on the
    cell alone, so equal cells throw equal darts in any text. Ranks up to
    ``limit`` are looked at; it doubles until every coordinate has a dart.
    """
    limit = size * (np.log(size) + 2) / len(cells)
    while True:
        signature, filled = np.zeros(size, _U), np.zeros(size, bool)
        darts, ranks = [], []
        alive, rank, thrown = cells, np.zeros(len(cells)), 0
        width = int(limit) + 1
        while len(alive):
            number = np.arange(thrown + 1, thrown + width + 1, dtype=_U) * _U(0xE7037ED1A0B428DB)
            dart = mix(alive[:, None] + number)
            gap = -np.log(((dart >> _U(11)).astype(float) + 0.5) / 2**53)
            at = rank[:, None] + np.cumsum(gap, 1)
            hit = at < limit
            darts.append(dart[hit])
            ranks.append(at[hit])
            on = hit[:, -1]
            alive, rank, thrown = alive[on], at[on, -1], thrown + width
        dart, order = np.concatenate(darts), np.argsort(-np.concatenate(ranks))
        dart = mix(dart[order] + _U(0x8EBC6AF09C88C6E3))
        place = (dart % _U(size)).astype(np.int64)
        # Ranks fall along the array, and the last value written to a place stays.
        signature[place], filled[place] = dart, True
        if filled.all():
            return signature
        limit *= 2


def _sketch(text: str | None) -> tuple[bytes | None, list[int] | None, bytes | None, int]:
    words = word_hashes(text) if text else ()
    if not len(words):
        return None, None, None, 0
    signature = dart_signature(shingle_cells(words))
    bands = np.arange(BANDS, dtype=_U)
    for row in signature.reshape(BANDS, ROWS).T:
        bands = mix(bands * _U(0xD1342543DE82EF95) + row)
    short = (signature >> _U(40)).astype(np.uint8)
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest(), bands.view(np.int64), short.tobytes(), len(words)


def _sketches(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_sketch(t) for t in texts], columns=["digest", "bands", "sketch", "n_words"], dtype=object)


def text_sketch(text: str) -> Column:
    """Digest of the words, band keys, one byte per signature coordinate (NULLs without words), and ``n_words``."""
    return F.pandas_udf(_sketches, "digest binary, bands array<long>, sketch binary, n_words long")(text)


def _cells(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: (shingle_cells(word_hashes(t)) >> _U(32)).astype(np.uint32).tobytes())


def text_cells(text: str) -> Column:
    """The cells of each text as packed 32-bit integers."""
    return F.pandas_udf(_cells, "binary")(text)


def _similarities(left: pd.Series, right: pd.Series) -> pd.Series:
    def one(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.sort(np.concatenate((x, y)))
        shared = int((both[1:] == both[:-1]).sum())
        return shared / (len(both) - shared)

    return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=float)


def cell_similarity(left: str, right: str) -> Column:
    """Weighted Jaccard similarity of packed cells."""
    return F.pandas_udf(_similarities, "double")(left, right)


def spanning_links(sketches: np.ndarray, floor: float = ESTIMATE_FLOOR) -> list[tuple[int, int]]:
    """Maximum spanning forest over estimated similarities of at least ``floor``."""
    n = len(sketches)
    best, parent = np.full(n, -1.0), np.zeros(n, int)
    out = np.ones(n, bool)
    links, at = [], 0
    for _ in range(n - 1):
        out[at] = False
        near = (sketches == sketches[at]).mean(1)
        closer = out & (near > best)
        best[closer], parent[closer] = near[closer], at
        at = int(np.argmax(np.where(out, best, -2.0)))
        if best[at] >= floor:
            links.append((int(parent[at]), at))
    return links


def _tile_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = set()
        for members in batch["members"]:
            members = sorted((m["id"], m["sketch"]) for m in members)
            sketches = np.frombuffer(b"".join(s for _, s in members), np.uint8).reshape(len(members), -1)
            found.update((members[min(x)][0], members[max(x)][0]) for x in spanning_links(sketches))
        yield pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


def bucket_links(texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of similar texts from ``texts(id, bands, sketch)``, a forest per bucket."""
    keys = texts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / TILE_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
    )
    members = (
        keys.join(shared.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .select("id", "key", F.explode(tiles).alias("tile"))
        .join(texts.select("id", "sketch"), "id")
    )
    return (
        members.groupBy("key", "tile")
        .agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInPandas(_tile_links, "a long, b long")
        .distinct()
    )


def linked_cells(links: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, cells)`` for the texts in ``docs(doc_id, text)`` that ``links(a, b)`` name."""
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    linked = docs.where(F.length("text") > 0).join(ends, "doc_id", "left_semi")
    return linked.select(F.col("doc_id").alias("id"), text_cells("text").alias("cells")).where(F.length("cells") > 0).dropDuplicates(["id"])


def verified_links(links: DataFrame, cells: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``links(a, b)`` between texts whose ``cells(id, cells)`` are similar enough."""
    both = links.join(cells.toDF("a", "cells_a"), "a").join(cells.toDF("b", "cells_b"), "b")
    return both.where(cell_similarity("cells_a", "cells_b") >= similarity).select("a", "b")


def star_centres(links: DataFrame) -> DataFrame:
    """``(id, centre)``: for each linked id but the smallest of its component, that smallest id.

    Alternates large-star and small-star steps, each written to the shared
    checkpoint folder, until a round changes no edge.
    """
    edges = links.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct().checkpoint()
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))]
    before = edges.agg(*mark).first()
    while before[0]:
        ways = edges.unionByName(edges.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
        least = ways.groupBy("lo").agg(F.least("lo", F.min("hi")).alias("m"))
        large = ways.where("hi > lo").join(least, "lo").select(F.col("m").alias("lo"), "hi").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array("lo", "hi")).alias("hi"), F.col("m").alias("lo"))
        edges = small.where("hi > lo").select("lo", "hi").distinct().checkpoint()
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("centre"))


def crossing_links(classes: np.ndarray, cells: list[bytes], asking: np.ndarray, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links between classes that hold similar texts: a forest.

    The texts marked in ``asking`` are compared with all others, on their packed cells.
    """
    sets = [np.frombuffer(c, np.uint32) for c in cells]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.zeros(len(places), bool)
    label, links = classes.copy(), []
    for at in np.flatnonzero(asking):
        own = places[begins[at] : ends[at]]
        held[own] = True
        shared = np.add.reduceat(held[places], begins, dtype=np.int64)
        held[own] = False
        near = shared / (sizes[at] + sizes - shared) >= similarity
        for other in np.unique(label[near]):
            if other != label[at]:
                links.append((int(label[at]), int(other)))
                label[label == other] = label[at]
    return links


def _crossing(tile: pd.DataFrame) -> pd.DataFrame:
    links = crossing_links(tile["class"].to_numpy(), list(tile["cells"]), tile["asking"].to_numpy(bool))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def missed_links(links: DataFrame, centres: DataFrame, texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of classes that similar texts join though the ``links`` between them failed.

    ``centres(id, centre)`` are the classes so far, ``texts(id, n_words)`` all texts
    and ``cells(id, cells)`` those of the texts with links, failed ones included.
    Classes that failed links connect form a group. Its largest class is not
    compared with itself, so a few texts beside a large class cost little.
    """
    ends = links.join(centres.toDF("a", "class_a"), "a", "left").join(centres.toDF("b", "class_b"), "b", "left")
    failed = ends.select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a != b")
    others = star_centres(failed).toDF("class", "group")
    groups = others.unionByName(others.select(F.col("group").alias("class"), "group").distinct())
    near = (
        texts.join(centres, "id", "left")
        .select("id", "n_words", F.coalesce("centre", "id").alias("class"))
        .join(groups, "class")
        .checkpoint()
    )
    blocks = F.greatest(F.count(F.lit(1)) / COMPARED_TEXTS, F.sum("n_words") * 4 / TILE_BYTES)
    sizes = near.groupBy("group", "class").agg(F.count(F.lit(1)).alias("n"), blocks.alias("blocks"))
    largest = F.max(F.struct("blocks", "class"))
    # Two texts alone have been compared already.
    layout = sizes.groupBy("group").agg(F.sum("n").alias("n"), F.sum("blocks").alias("blocks"), largest.alias("largest")).where("n > 2").select(
        "group", F.col("largest.class").alias("main"), F.ceil("largest.blocks").alias("wide"),
        F.greatest(F.lit(1), F.ceil(F.col("blocks") - F.col("largest.blocks"))).alias("rest"),
    )
    # Blocks 0 to rest - 1 meet all blocks; those of the largest class come after them.
    in_main, draw = F.col("class") == F.col("main"), F.xxhash64("id")
    own = F.when(in_main, F.col("rest") + F.pmod(draw, F.col("wide"))).otherwise(F.pmod(draw, F.col("rest")))
    last = F.col("rest") - 1 + F.when(in_main, 0).otherwise(F.col("wide"))
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), last), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    )
    members = near.join(layout, "group").withColumn("own", own).select("id", "class", "group", "own", F.explode(tiles).alias("tile"))
    return (
        members.join(cells, "id")
        .select("group", "tile", "class", (F.col("own") == F.col("tile.i")).alias("asking"), "cells")
        .groupBy("group", "tile")
        .applyInPandas(_crossing, "a long, b long")
    )


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for each row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` among the documents that a chain
    of similar texts (0.8 or more on five-word shingles) joins. Missing, empty
    and blank texts have nothing to compare: each is a class of its own.
    Rows that repeat a ``doc_id`` count as one document.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", text_sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    copies = sketched.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("id"))
    texts = sketched.withColumnRenamed("doc_id", "id").join(copies, ["id", "digest"], "left_semi").dropDuplicates(["id"])
    links = bucket_links(texts).checkpoint()
    cells = linked_cells(links, docs).checkpoint()
    centres = star_centres(verified_links(links, cells))
    joined = star_centres(missed_links(links, centres, texts.select("id", "n_words"), cells)).toDF("class", "first")
    classes = copies.join(centres, "id", "left").select("digest", F.coalesce("centre", "id").alias("class"))
    classes = classes.join(joined, "class", "left").select("digest", F.coalesce("first", "class").alias("class_id"))
    return sketched.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates; the first of a class is ``kept``."""
    classes = duplicate_classes(spark.read.parquet(table_file(data_dir, "documents")))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))

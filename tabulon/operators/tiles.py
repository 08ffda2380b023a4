"""Compare the members of groups with one another in tasks of bounded size.

A group of any size is dealt into blocks, and a tile holds two blocks (or one
twice). Each pair of members meets in exactly one tile's pair of blocks, so no
task holds a whole large group and no pair is ever written down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.skew import hot_key_join


def in_tiles(members: DataFrame, key: str, member: str, rows: int, weight: Column | None = None) -> DataFrame:
    """``members`` of groups of two or more, once for each tile they belong to.

    ``key`` names the group, ``member`` identifies a member in it; a block has
    about ``rows`` members, or members of that total ``weight``. Added columns: ``tile``, to group by with ``key``,
    and ``side``: 0 in the tile's first block, 1 in its second. A tile whose
    blocks are the same holds side 0 alone.
    """
    counts = members.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.lit(1) if weight is None else weight).alias("_weight")
    ).where("n > 1").checkpoint()
    blocks = counts.select(key, F.ceil(F.col("_weight") / rows).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(
            F.struct(F.least("_own", other).alias("i"), F.greatest("_own", other).alias("j")).alias("tile"),
            (F.col("_own") > other).cast("int").alias("side"),
        ),
    )
    dealt = hot_key_join(members, blocks, key, counts).withColumn("_own", own)
    return dealt.select(*members.columns, F.explode(tiles).alias("_at")).select(*members.columns, "_at.tile", "_at.side")

"""Exact top-k inner-product search in tiles.

Query vectors and candidate vectors are packed into blocks. Each pair of a
query block and a shard is one matrix product whose best k per query are
selected at once; the partial lists are then merged as a tree, so that no
task ever holds more than a fixed number of lists of one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.readers import table_file

SHARD_ROWS = 4096
QUERY_ROWS = 1024
# Partial lists of a query that one merge step joins.
MERGE_LISTS = 32


def scaled_codes(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for each component; NULL for a vector with a missing or non-finite one."""
    number = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(number, lambda x: F.floor(x * scale).cast("long")))


def padded(codes: Column, width: int | None) -> Column:
    """``codes`` with zeros up to ``width`` entries, one at least."""
    missing = F.greatest(F.lit(width or 1), F.lit(1)) - F.size(codes)
    return F.concat(codes, F.array_repeat(F.lit(0), missing))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int):
    """Row numbers and scores of each query's ``k`` best shard rows, best first.

    Ties go to the smaller id; a row with the query's own id is left out
    (its score is returned masked). ``ids`` must ascend.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, shard.shape[1])
    exact = bound * (len(ids) + 1) < 2**52
    kind = np.float64 if exact else np.int64
    scores = queries.astype(kind) @ shard.astype(kind).T
    own = query_ids[:, None] == ids
    k = min(k, len(ids))
    if exact:
        # One number orders by score, then by id.
        order = scores * len(ids) - np.arange(len(ids))
        order[own] = -np.inf
        top = np.argpartition(-order, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(k), (len(scores), 1))
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(order, top, 1), axis=1), 1)
    else:
        top = np.array([np.lexsort((ids, -row, mine))[:k] for row, mine in zip(scores, own)])
    best = np.take_along_axis(scores, top, 1).astype(np.int64)
    return top, np.ma.masked_array(best, np.take_along_axis(own, top, 1))


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for tile in batch.itertuples():
            ids, query_ids = np.asarray(tile.ids), np.asarray(tile.query_ids)
            order = np.argsort(ids, kind="stable")
            shard = np.asarray(tile.codes).reshape(len(ids), -1)[order]
            queries = np.asarray(tile.query_codes).reshape(len(query_ids), -1)
            top, scores = best_in_tile(queries, query_ids, shard, ids[order], k)
            found = [
                [{"score": s, "id": i} for s, i in zip(line.compressed().tolist(), near[~np.ma.getmaskarray(line)].tolist())]
                for line, near in zip(scores, ids[order][top])
            ]
            yield pd.DataFrame({"query_id": query_ids, "part": tile.shard, "top": found})


def _packed(rows: DataFrame, tile: Column, names: tuple[str, str, str]) -> DataFrame:
    packed = rows.groupBy(tile.alias("tile")).agg(F.collect_list(F.struct("id", "codes")).alias("rows"))
    return packed.select("tile", F.col("rows.id"), F.flatten("rows.codes")).toDF(*names)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products for each query row of ``vectors(id, codes)``.

    ``codes`` holds integers; rows where it or ``id`` is NULL take no part, shorter
    vectors count as padded with zeros. Rows that repeat an ``id`` count as one
    vector, the smallest of theirs. Output: ``query_id``, ``rank`` from 1,
    ``id`` and ``score``. Equal scores rank by the smaller id.
    """
    vectors = vectors.select("id", "codes", is_query.alias("is_query")).where(F.col("codes").isNotNull() & F.col("id").isNotNull())
    rows, asked, width = vectors.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("codes"))).first()
    vectors = vectors.groupBy("id").agg(F.min(padded(F.col("codes"), width)).alias("codes"), F.max("is_query").alias("is_query"))
    shards = -(-rows // SHARD_ROWS) or 1
    slot = F.xxhash64("id")
    shard = _packed(vectors, F.pmod(slot, F.lit(shards)), ("shard", "ids", "codes"))
    tile = F.pmod(slot, F.lit(-(-asked // QUERY_ROWS) or 1))
    queries = _packed(vectors.where("is_query"), tile, ("tile", "query_ids", "query_codes"))
    # Every query block meets every shard once.
    sent = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = sent.join(shard, "shard").mapInPandas(
        lambda batches: _search(batches, k), "query_id long, part long, top array<struct<score: long, id: long>>"
    )
    while True:
        shards = -(-shards // MERGE_LISTS)
        merged = F.array_sort(
            F.flatten(F.collect_list("top")),
            lambda x, y: F.when(x["score"] != y["score"], F.when(x["score"] > y["score"], -1).otherwise(1))
            .otherwise(F.when(x["id"] < y["id"], -1).when(x["id"] > y["id"], 1).otherwise(0)),
        )
        parts = parts.groupBy("query_id", F.floor(F.col("part") / MERGE_LISTS).alias("part")).agg(
            F.slice(merged, 1, k).alias("top")
        )
        if shards == 1:
            break
    best = parts.select("query_id", F.posexplode("top").alias("rank", "best"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "best.id", "best.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth ``vec_id``."""
    table = spark.read.parquet(table_file(data_dir, "embeddings"))
    vectors = table.select(F.col("vec_id").alias("id"), scaled_codes(F.col("embedding")).alias("codes"))
    return top_k(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")

"""Mix sources to target sizes by balanced sampling (the cube method).

A source that should give 1.4 times its size takes every document once and a
sample with inclusion probability 0.4. The sample is drawn so that both its
number of documents and its number of words stay at their expected totals:
the flight phase moves the probabilities of three undecided documents at a
time along the null space of the two totals until one of them reaches 0 or 1.
Blocks of a source fly in parallel; what they leave undecided is gathered
level by level until one small landing problem per source remains, which is
settled by the combination nearest to the totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.ranking import dense_positions
from tabulon.operators.skew import hot_key_join
from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file

WORD = r"[^\x20\x09-\x0D]+"
# Documents that fly together in one task.
BLOCK_DOCS = 2048
# Documents kept back from the flight for the landing, which tries all their combinations.
LANDING_DOCS = 12
_EDGE = 1e-9


def cube_flight(prob: np.ndarray, size: np.ndarray, rng: np.random.Generator, stop: int) -> None:
    """Settle ``prob[:stop]`` in place to 0 or 1, but for two entries at most.

    Each step keeps the sums of ``prob`` and of ``prob * size``, and each
    entry keeps its expected value.
    """
    free: list[int] = []
    p, s = prob.tolist(), size.tolist()
    draws = iter(rng.random(stop + 1).tolist())
    following = 0
    while True:
        while len(free) < 3 and following < stop:
            if _EDGE < p[following] < 1 - _EDGE:
                free.append(following)
            following += 1
        if len(free) < 3:
            break
        a, b, c = (s[i] for i in free)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(free, way) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(free, way) if u)
        step = up if next(draws) * (up + down) < down else -down
        for i, u in zip(free, way):
            p[i] += step * u
        free = [i for i in free if _EDGE < p[i] < 1 - _EDGE]
    prob[:] = [round(x) if x <= _EDGE or x >= 1 - _EDGE else x for x in p]


def land(prob: np.ndarray, size: np.ndarray) -> None:
    """Settle the last few fractions in place, nearest to the expected totals.

    Tries every combination; words count first, documents break near-ties.
    """
    left = np.flatnonzero((prob > 0) & (prob < 1))
    if not len(left):
        return
    picks = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    words = np.abs(picks @ size[left] - prob[left] @ size[left])
    count = np.abs(picks.sum(1) - prob[left].sum())
    prob[left] = picks[np.argmin(words + 0.01 * count * max(size[left].mean(), 1.0))]


def exchange(prob: np.ndarray, size: np.ndarray, words: float) -> None:
    """Swap the one document taken for one left out that brings the total nearest to ``words``, in place.

    A large document can stay undecided to the end, and then no choice among
    the last few reaches the total. Taking or dropping a single document counts
    as a swap with nothing.
    """
    short = words - prob @ size
    out = np.flatnonzero(prob == 0)
    out = out[np.argsort(size[out], kind="stable")]
    drop, take = np.append(np.flatnonzero(prob == 1), -1), np.concatenate(([-1], out))
    freed, gained = np.append(size[drop[:-1]], 0.0), np.concatenate(([0.0], size[out]))
    at = np.searchsorted(gained, freed + short)
    choices = np.stack((np.clip(at - 1, 0, len(take) - 1), np.clip(at, 0, len(take) - 1)))
    off = np.abs(short + freed - gained[choices])
    which, pair = np.unravel_index(np.argmin(off), off.shape)
    if off[which, pair] < abs(short):
        for place, value in ((drop[pair], 0.0), (take[choices[which, pair]], 1.0)):
            if place >= 0:
                prob[place] = value


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["order", "doc_id", "size"], ignore_index=True)
    # The smallest documents are kept for the landing: they fill any gap.
    small = np.argsort(block["size"].to_numpy(), kind="stable")[:LANDING_DOCS]
    block = pd.concat((block.drop(index=small), block.iloc[small]), ignore_index=True)
    prob, size = block["prob"].to_numpy(float).copy(), block["size"].to_numpy(float)
    words = prob @ size
    rng = np.random.default_rng(abs(int(block["order"].min())))
    cube_flight(prob, size, rng, max(0, len(block) - LANDING_DOCS))
    if block["blocks"].iloc[0] == 1:
        land(prob, size)
        exchange(prob, size, words)
    return block.assign(prob=prob)


def capped_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target`` to ``sources(weight, source_size)``: shares of the total size by weight.

    No target exceeds ``cap`` times its source's size; what a cap cuts off is
    shared among the others by weight until no target is above its cap. Each
    pass reads the totals of the capped and the free sources.
    """
    limit, level = F.col("source_size") * F.lit(float(cap)), 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        fixed, free = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double")))
        ).first()
        raised = (total - fixed) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame, cap: float = 3.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters a mix of sources with the given weights.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``weights`` has a row
    for each ``source`` (NULL is a source too), its ``weight``, and the
    source's ``source_size`` and ``n_docs``. Output: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``copies`` and the columns of ``docs``
    named in ``carry``. Repeated rows are drawn one by one; a source without words takes nothing. A rerun gives the
    same mix.
    """
    checkpoint_root(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = capped_targets(weights, cap).select(
        key.alias("key"), "source_size", "target", F.ceil(F.col("n_docs") / BLOCK_DOCS).alias("blocks"), rate.alias("rate")
    )
    # One source may hold much of the corpus, so its rows are spread for the join.
    counts = weights.select(key.alias("key"), "n_docs")
    flying = hot_key_join(docs.select("doc_id", "source", "size", *carry, key.alias("key")), goals, "key", counts, "n_docs", task_rows=2 * BLOCK_DOCS).select(
        "*", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("prob"),
        F.xxhash64("doc_id", "size", *carry).alias("order"),
    )
    most = weights.agg(F.max(F.ceil(F.col("n_docs") / BLOCK_DOCS))).first()[0] or 1
    settled = None
    while True:
        block = F.pmod(F.xxhash64("order"), F.col("blocks")).alias("block")
        flown = flying.groupBy("key", "blocks", block).applyInPandas(_settle, flying.schema)
        if most > 1:
            flown = flown.checkpoint()
        open_ = (F.col("prob") > 0) & (F.col("prob") < 1)
        done = flown.where(~open_)
        settled = done if settled is None else settled.unionByName(done)
        if most == 1:
            break
        # Each block leaves LANDING_DOCS + 2 documents at most.
        fewer = F.ceil(F.col("blocks") * (LANDING_DOCS + 2) / BLOCK_DOCS)
        flying = flown.where(open_).withColumn("blocks", fewer)
        most = -(-most * (LANDING_DOCS + 2) // BLOCK_DOCS)
    copies = (F.col("whole") + F.col("prob")).cast("long")
    return settled.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *carry)


def word_count(text: Column) -> Column:
    """Words of a text; 0 when it is missing."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sized: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code-point order, NULL last."""
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    ranked = dense_positions(sources, [F.col("source").isNull(), F.col("source")])
    return ranked.select(
        "source", "source_size", "n_docs", (F.pmod(F.col("position") - 1, F.lit(cycle)) + 1).alias("weight")
    ).checkpoint()


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: each one's size and the words that the mix takes of it."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_file(data_dir, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    mixed = mix_sources(sized, cycled_weights(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )

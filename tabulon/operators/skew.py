"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of the rows makes one task do a third of the work. :func:`hot_key_join`
salts only the hot keys:

- a key is *hot* when it has more rows than one task should get; that limit is
  at least ``1 / max_hot`` of all rows, so there are at most ``max_hot`` hot
  keys and their list has a proven size bound;
- a hot key's rows are spread over as many tasks as its row count asks for, and
  the small side's row for it is copied once per task;
- rows with a NULL key match nothing; where they stay in the result they are
  spread too;
- every other row keeps salt 0, and one shuffle join on ``(key, salt)``
  produces exactly the plain join.

The big side is read once; the per-key counts usually come from an aggregate
the caller computes anyway.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a single task should get at most ...
TASK_ROWS = 1_000_000
# ... unless that made more hot keys than this.
MAX_HOT = 4096
# Tasks over which rows with a NULL key are spread.
NULL_SALTS = 4096


def hot_keys(
    counts: DataFrame, key: str, count_col: str, max_hot: int = MAX_HOT, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Hot keys (at most ``max_hot``) with the number of tasks each needs, as ``salts``.

    ``counts`` has one row per key with its row count in ``count_col``.
    """
    total = counts.agg(F.sum(count_col).alias("_total")).first()[0] or 0
    limit = max(task_rows, total / max_hot)
    rows = F.col(count_col)
    return counts.filter((rows > limit) & F.col(key).isNotNull()).select(key, F.ceil(rows / limit).cast("int").alias("salts"))


# Share of the big side sampled to find hot keys when no per-key counts are
# at hand; a key holding a large share of the rows shows up in any sample.
DEFAULT_SAMPLE = 0.01


def sampled_counts(big: DataFrame, key: str, fraction: float = DEFAULT_SAMPLE, seed: int = 17) -> DataFrame:
    """Estimated row count per key from a fixed-seed sample of ``big``, as ``n``.

    Enough to find hot keys for :func:`hot_key_join` (which keys get salted
    never changes the join's result) without aggregating the whole table.
    """
    return big.sample(fraction=fraction, seed=seed).groupBy(key).agg((F.count(F.lit(1)) / fraction).alias("n"))


def hot_key_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    counts: DataFrame,
    count_col: str = "n",
    how: str = "inner",
    max_hot: int = MAX_HOT,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per ``key``) on ``key``, skew-safe.

    ``counts`` gives the number of ``big`` rows per key. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``; NULL keys never
    match, as in a plain equi-join. Output columns: ``big``'s, then (for
    ``inner`` and ``left``) ``small``'s without the key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("how must be 'inner', 'left', 'left_semi' or 'left_anti'")
    keep = big.columns if how in ("left_semi", "left_anti") else big.columns + [c for c in small.columns if c != key]
    cols = [F.col(f"`{c}`") for c in keep]
    # At most max_hot rows by construction.
    hot = {row[0]: row["salts"] for row in hot_keys(counts, key, count_col, max_hot, task_rows).collect()}
    stay = how in ("left", "left_anti")
    if not hot and not stay:
        return big.join(small, key, how).select(*cols)
    name = F.col(f"`{key}`")
    salts = F.lit(1)
    if hot:
        listed = F.create_map(*map(F.lit, chain.from_iterable(hot.items())))
        salts = F.when(name.isin(list(hot)), F.try_element_at(listed, name)).otherwise(salts)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    spread = F.when(name.isNull(), F.lit(NULL_SALTS)).otherwise(salts) if stay else salts
    big_salted = big.withColumn("_salt", F.when(spread > 1, F.pmod(row_hash, spread)).otherwise(F.lit(0)))
    small_salted = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    joined = big_salted.join(small_salted, [key, "_salt"], how)
    return joined.select(*cols)

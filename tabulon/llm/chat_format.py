"""Render logged chats as training texts, without snapshots of longer chats.

Chat logs often hold a conversation again after every turn. A running hash of
the turns identifies each beginning of a conversation; conversations whose
whole hash is also a beginning of a longer one are snapshots and are dropped
before anything is rendered. Of equal conversations the first stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash every beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Adds ``place``
    (from 1), ``last`` and the 128-bit hash ``(h1, h2)`` of the turns so far.
    Repeated rows count once; rows without ``conv_id`` belong to no
    conversation and are left out; a missing role or text differs from an
    empty one only there.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    content = [F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    placed = rows.withColumns({"place": F.row_number().over(order), "last": F.lead(F.lit(False), 1, True).over(order)})
    # The place is part of each turn's hash, so the exclusive-or of the hashes depends on the order.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumns({
        "h1": F.bit_xor(F.xxhash64("place", *content)).over(so_far),
        "h2": F.bit_xor(F.xxhash64(F.lit("second"), "place", *content)).over(so_far),
    })


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_copies`` of conversations that begin no longer one.

    Equal conversations are counted together under the smallest id, before
    the anti-join, so that a frequent one is a single row.
    """
    same = ["place", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    begun = prefixes.where("NOT last").select(*same).distinct()
    return whole.join(begun, same, "left_anti").select("conv_id", "n_copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """One rendered text for each maximal conversation.

    Output: ``conv_id``, ``n_turns``, ``n_copies`` (equal conversations in the
    log) and ``text``: each turn as ``<|role|>`` on a line, then its text.
    """
    checkpoint_root(turns.sparkSession)
    prefixes = turn_prefixes(turns)
    kept = maximal_conversations(prefixes.drop("role", "text").checkpoint())
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    rows = turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id").distinct()
    turn = F.struct("turn", "role", "text", line.alias("line"))
    chats = rows.groupBy("conv_id", "n_copies").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select("conv_id", F.size("turns").alias("n_turns"), "n_copies", F.array_join("turns.line", "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations, rendered, without snapshots and repeats."""
    return format_chats(spark.read.parquet(table_file(data_dir, "conversations")))

"""Words that set one group of texts apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_words(text: str | Column) -> Column:
    """The distinct runs of letters, of any script, in the lower-cased text; none if it is missing."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))


def key_words(uses: DataFrame, sizes: DataFrame, totals: DataFrame, texts: int, k: int) -> DataFrame:
    """The ``k`` words of each group with the highest log-likelihood ratio.

    ``uses(group, word, n)``: texts of the group that hold the word;
    ``sizes(group, size)``: texts of the group; ``totals(word, total)``: texts
    of the whole collection that hold it, out of ``texts``. Only words more
    frequent in the group than elsewhere count. Output: ``group``, ``rank``,
    ``word``, ``n`` and ``score``; equal scores go by word.
    """
    n, others = F.col("n"), F.col("total") - F.col("n")
    expected = F.col("total") * F.col("size") / F.lit(texts)
    elsewhere = F.when(others > 0, others * F.ln(others / (F.col("total") - expected))).otherwise(0.0)
    scored = uses.join(totals, "word").join(sizes, "group").where(n > expected)
    scored = scored.select("group", "word", "n", (2 * (n * F.ln(n / expected) + elsewhere)).alias("score"))
    # Spark keeps the k best of each task before it shuffles the groups.
    best = Window.partitionBy("group").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("group", "rank", "word", "n", "score")

"""Token and n-gram expressions built from Spark's array functions.

They stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.lists import as_col, strip_space


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order.

    Leading, trailing and repeated white space never make empty tokens; NULL
    or blank text gives an empty array.
    """
    parts = F.split(strip_space(as_col(c)), r"\s+")
    return F.coalesce(F.filter(parts, lambda x: x != F.lit("")), F.array().cast("array<string>"))


def ngrams(tokens: Column, n: int = 5, joiner: str = " ") -> Column:
    """Every run of ``n`` consecutive tokens joined by ``joiner``, in order.

    ``k`` tokens give ``max(k - n + 1, 0)`` n-grams; a NULL or short array
    gives an empty array.

    ``tokens`` should be a column of an earlier projection (see
    :func:`with_ngrams`), not a tokenising expression: the lambda reads the
    array once per n-gram, and an expression there would be re-evaluated
    each time.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    size = F.size(tokens)
    starts = F.sequence(F.lit(1), F.greatest(size - F.lit(n - 1), F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), joiner))
    return F.when(tokens.isNotNull() & (size >= F.lit(n)), grams).otherwise(
        F.array().cast("array<string>")
    )


def with_ngrams(df: DataFrame, tokens: Column, out: str, keep: list[str], n: int = 5) -> DataFrame:
    """Project ``keep`` and the n-grams of ``tokens`` as ``out``.

    The tokens are computed once per row in their own projection, which
    Spark keeps separate because the n-gram step reads them many times.
    """
    tokenised = df.select(*keep, tokens.alias("_tokens"))
    return tokenised.select(*keep, ngrams(F.col("_tokens"), n).alias(out))

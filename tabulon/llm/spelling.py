"""Spelling variants: words one letter apart, grouped under their common form.

Two words that differ by one letter share their first half or their second
half, so words meet in groups by half. Within a group, every position and
letter has a bitset over the words: bit w says that word w has that letter
there. A word is then matched against 64 others at once. Going through its
letters, bitsets track the words that agree so far without an error, those with
one replaced letter, and those with one letter more, which are read one
position further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.tiles import in_tiles
from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file

LEAST_LETTERS, LEAST_USES = 7, 2
# A word's form must be so many times as frequent as the word.
FORM_RATIO = 10
RUN = r"[A-Za-zÀ-ÿ]+"
# Words on each side of a tile.
TILE_WORDS = 4096
# One in so many runs loses a letter.
DAMAGED = 31

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
# Bitset words that one call of close_pairs goes through for each letter.
_LANES = 1 << 18


def letter_codes(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, one row per word, padded with zeros to ``width``."""
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def close_pairs(codes: np.ndarray, longer: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``codes`` in one ``group`` that are a replaced or an inserted letter apart.

    Rows of a group lie together. A word fills its row, if it is ``longer``, or
    all but the last column. Two equally long words appear once each way, and
    only if they are the shorter kind; otherwise the first word is the shorter.
    """
    alphabet, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(group), -1)
    # Each group begins in a new word of the bitsets.
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    counts = np.diff(np.concatenate((starts, [len(group)])))
    lanes = -(-counts // 64)
    first = np.cumsum(lanes) - lanes
    own = np.repeat(np.arange(len(starts)), counts)
    slot = np.arange(len(group)) - starts[own] + 64 * first[own]
    lane, bit = slot // 64, _BITS[slot % 64]
    row_at = np.zeros(64 * lanes.sum(), np.int64)
    row_at[slot] = np.arange(len(group))

    def bitsets(letters: np.ndarray, kinds: int) -> np.ndarray:
        """For each letter, the set of words that have it."""
        sets = np.zeros((kinds, lanes.sum()), np.uint64)
        np.bitwise_or.at(sets, (letters, lane), bit)
        return sets

    # Every shorter word is matched with all lanes of its group.
    asking = np.flatnonzero(~longer)
    word = np.repeat(asking, lanes[own[asking]])
    size = lanes[own[asking]]
    against = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + first[own[word]]
    same = np.full(len(word), ~np.uint64(0))
    replaced, inserted = np.zeros(len(word), np.uint64), np.zeros(len(word), np.uint64)
    after = bitsets(codes[:, 0], len(alphabet))
    for place in range(codes.shape[1] - 1):
        here, after = after, bitsets(codes[:, place + 1], len(alphabet))
        letter = codes[word, place]
        fits = here[letter, against]
        inserted = (inserted | same) & after[letter, against]
        replaced = (replaced & fits) | (same & ~fits)
        same &= fits
    short, long = bitsets(longer.astype(int), 2)
    # A longer word may also end in its extra letter.
    hits = (replaced & short[against]) | ((inserted | same) & long[against])
    at = np.flatnonzero(hits)
    pair, place = np.nonzero(hits[at, None] & _BITS)
    return word[at[pair]], row_at[64 * against[at[pair]] + place]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Tiles of one word length are matched together, up to a limit.
        lengths = batch.column("length").to_numpy()
        tiles, sizes = batch.column("members"), batch.column("members").value_lengths().to_numpy()
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            work = np.cumsum(sizes[chosen] * (sizes[chosen] // 64 + 1) + length)
            for part in np.split(chosen, np.flatnonzero(np.diff(work // _LANES)) + 1):
                members = tiles.take(pa.array(part)).flatten()
                group = np.repeat(np.arange(len(part)), sizes[part])
                codes = letter_codes(members.field("word").to_pylist(), int(length) + 1)
                a, b = close_pairs(codes, codes[:, -1] > 0, group)
                side = members.field("side").to_numpy()
                double = np.bincount(group, side) > 0
                half = int(length) // 2
                # A tile of two blocks matches one with the other. Words that share both halves meet by their first.
                last = batch.column("by_end").take(pa.array(part)).to_numpy(zero_copy_only=False)[group]
                fresh = (~double[group[a]] | (side[a] != side[b])) & (~last[a] | (codes[a, :half] != codes[b, :half]).any(1))
                a, b = a[fresh], b[fresh]
                back = codes[b, -1] > 0
                a, b = np.concatenate((a, b[back])), np.concatenate((b, a[back]))
                word, uses = members.field("word"), members.field("n")
                yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)), uses.take(pa.array(b))], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all ``words(word, n)`` that are one letter apart, each pair both ways.

    An inserted, deleted or replaced code point is one letter. Words must
    differ and have two letters at least.
    """
    # Groups by length of the shorter word: a word meets those of its length and one more, and those one shorter.
    at = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    ends = words.select("word", "n", at).where("length > 1").select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    half = F.floor(F.col("length") / 2).cast("int")
    shared = F.when(F.col("by_end"), F.right("word", half)).otherwise(F.left("word", half))
    keyed = ends.withColumn("key", F.concat_ws(" ", "length", "by_end", shared))
    tiles = in_tiles(keyed, "key", "word", TILE_WORDS, F.greatest(F.lit(1.0), F.col("length") / 64))
    grouped = tiles.groupBy("key", "length", "by_end", "tile").agg(F.collect_list(F.struct("word", "n", "side")).alias("members"))
    return grouped.select("length", "by_end", "members").mapInArrow(_near_words, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The common form of each of the distinct ``words(word, n)``.

    A word's ``form`` is the most frequent word one letter away (ties: the
    first in code-point order), if that is at least ``ratio`` times as
    frequent; else NULL. ``root`` is where following forms ends: the word itself
    if it has none. Also ``n_near``, the words one letter away, and ``form_n``.
    """
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.form", "f.form_n").checkpoint()
    # Each round doubles how far a word has followed its forms. Uses grow by the ratio, so chains are short.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moving = True
    while moving:
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moving = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_words(runs: DataFrame) -> DataFrame:
    """``(word, n)``: the words of ``runs(word)`` that are long and frequent enough to have variants."""
    counted = runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= LEAST_USES)


def damaged_runs(docs: DataFrame, one_in: int = DAMAGED) -> DataFrame:
    """Letter runs (``word``) of ``docs(doc_id, text)``, with a letter missing from one in ``one_in``.

    Which runs lose which letter follows from the document and the run, so the
    variants to be found are known in advance. Missing texts have no runs; a
    missing ``doc_id`` counts as an empty one.
    """
    long_runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(RUN.replace("+", f"{{{LEAST_LETTERS},}}")), F.lit(0))
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(long_runs).alias("word"))
    hashed = runs.withColumn("hash", F.crc32(F.concat_ws(":", "doc_id", "word")))
    place = (F.col("hash") % F.length("word")).cast("int")
    rest = F.concat(F.left("word", place), F.substring("word", place + 2, F.length("word")))
    return hashed.select(F.when(F.col("hash") % one_in == 0, rest).otherwise(F.col("word")).alias("word"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common forms of all words of the documents, some of which lose a letter first."""
    docs = spark.read.parquet(table_file(data_dir, "documents"))
    return spelling_forms(counted_words(damaged_runs(docs)))

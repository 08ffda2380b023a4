"""Token counts of whole texts, looked up rather than encoded.

The tokenizer drops white space, so the tokens of a text are those of its
blank-separated pieces. Two tiers give a piece's length without encoding it:
a compact table of frequent pieces, broadcast once, and a cache that each
Python worker fills with the pieces it has met. Only the rest is encoded, on
the spot; no piece is ever shuffled.
"""

from __future__ import annotations

import functools
import json
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.sources.readers import table_file

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Pieces that a worker remembers before it starts anew, and how long they may be:
# where blanks are rare, a piece can be a whole paragraph.
CACHED_PIECES, CACHED_LETTERS = 400_000, 48
# Texts whose pieces are held at once.
_TEXTS = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@functools.lru_cache(maxsize=2)
def _worker_cache(definition: str) -> dict[str, int]:
    return {}


def encoded_lengths(definition: str, pieces: list[str]) -> dict[str, int]:
    """Number of tokens of each piece, by encoding it."""
    found = _tokenizer(definition).encode_batch_fast(pieces, add_special_tokens=False)
    return dict(zip(pieces, map(len, found)))


def frequent_lengths(definition: str) -> dict[str, int]:
    """Lengths of the pieces that the tokenizer's vocabulary holds as whole words.

    A vocabulary keeps the words that were most frequent in its training
    text, so its size bounds this table.
    """
    words = [w.removesuffix("</w>") for w in json.loads(definition)["model"]["vocab"] if w.endswith("</w>") and w.isascii()]
    return {"": 0} | encoded_lengths(definition, words)


def count_tokens(texts: list[str], definition: str, frequent: dict[str, int], cache: dict[str, int]) -> list[int]:
    """Tokens of each text; ``cache`` gains the pieces that weren't known."""
    counts = []
    for i in range(0, len(texts), _TEXTS):
        # Cutting at blanks and line ends only is safe whatever else counts as white space.
        split = [text.replace("\n", " ").split(" ") for text in texts[i : i + _TEXTS]]
        rare = set().union(*split) - frequent.keys()
        missing = [piece for piece in rare if piece not in cache]
        if len(cache) + len(missing) > CACHED_PIECES:
            cache.clear()
            missing = list(rare)
        new = encoded_lengths(definition, missing)
        long = {piece: new.pop(piece) for piece in missing if len(piece) > CACHED_LETTERS}
        cache.update(new)
        for pieces in split:
            counts.append(sum(frequent[p] if p in frequent else cache[p] if p in cache else long[p] for p in pieces))
    return counts


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text`` without added special tokens; 0 when it is missing.

    The tokenizer (one that drops white space) is read on the driver and sent
    along, so executors need no file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    sent = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        tokenizer, frequent = sent.value
        return pd.Series(count_tokens(texts.tolist(), tokenizer, frequent, _worker_cache(tokenizer)), dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2048 tokens."""
    docs = spark.read.parquet(table_file(data_dir, "documents"))
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file(TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

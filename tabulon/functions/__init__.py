"""Column expressions shared by the operators."""

from tabulon.functions.dates import (
    date_or_error,
    parses_as_timestamp,
    strict_date,
    try_date,
    try_timestamp_ntz,
)
from tabulon.functions.lists import (
    clean_pieces,
    count_raw_pieces,
    raw_pieces,
    strip_space,
)
from tabulon.functions.stats import stddev, pearson
from tabulon.functions.text import ngrams, word_tokens

__all__ = [
    "clean_pieces",
    "count_raw_pieces",
    "stddev",
    "ngrams",
    "date_or_error",
    "parses_as_timestamp",
    "pearson",
    "raw_pieces",
    "strict_date",
    "strip_space",
    "try_date",
    "try_timestamp_ntz",
    "word_tokens",
]

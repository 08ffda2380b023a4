"""Secrets in texts: known shapes, and random-looking tokens found by statistical tests.

Besides assignments, access keys and long hex strings, the scan tests every
long token that mixes letters and digits. Its encoding is inferred from its
characters, and the token must pass as random: even use of the alphabet
(chi-squared), number of runs above and below the middle of the alphabet, and
no correlation between neighbours. Ordinary text repeats some letters far more
often, the more visibly the longer it is, so each token also gets the
probability that text of its length would look this even and mix letters and
digits this thoroughly. Tokens are reported at a false-discovery rate controlled
over the whole corpus.

Everything is built from Spark's own functions; no Python runs on the data.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.arrays import let, running
from tabulon.sources.readers import table_file

KEYWORDS = r"(password|passwd|secret|token|api_?key)"
ASSIGNMENT = r"(?i)" + KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings from narrow to wide: the characters a token may use.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/"]
# Two letters of ordinary text are equal this often, and in a small alphabet
# at least 1.9 times as often as in even use.
TEXT_REPEATS, TEXT_UNEVENNESS = 0.066, 1.9
FALSE_DISCOVERIES = 0.01
# In ordinary text, letters turn to digits or back this often per character.
TEXT_TURNS = 0.1
_SPANS = "array<struct<start:int,end:int,from_byte:int,to_byte:int,value:string>>"


def found_spans(text: Column, pattern: str, likely: Column, value_group: int = 0) -> Column:
    """Matches of ``pattern`` as an array of (start, end, from_byte, to_byte, value).

    Positions count code points, and UTF-8 bytes; ``value`` is the given group.
    ``likely`` must hold wherever the pattern matches; it saves the work on
    other texts.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))

    def spans(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.struct(
            (F.length(p["gap"]) + F.length(p["whole"])).alias("n"), (F.octet_length(p["gap"]) + F.octet_length(p["whole"])).alias("b")
        ))
        ends = running(sizes, "struct<n:int,b:int>", lambda x, y: F.struct((x["n"] + y["n"]).alias("n"), (x["b"] + y["b"]).alias("b")))
        return F.zip_with(parts, ends, lambda p, e: F.struct(
            (e["n"] - F.length(p["whole"])).alias("start"), e["n"].alias("end"),
            (e["b"] - F.octet_length(p["whole"])).alias("from_byte"), e["b"].alias("to_byte"), p["value"].alias("value"),
        ))

    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    return F.when(likely, let(parts, spans).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _labelled(spans: Column, kind: str) -> Column:
    place = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), place.alias("kind"), s["end"].alias("end"), s["from_byte"].alias("from_byte"), s["to_byte"].alias("to_byte")
    ))


def known_secrets(text: Column) -> Column:
    """Sorted spans (start, kind, end, from_byte, to_byte) of assignments, access keys and hex strings."""
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(found_spans(text, ASSIGNMENT, text.rlike("(?i)" + KEYWORDS), 2), lambda s: F.length(s["value"]) >= 6)
    access = F.filter(found_spans(text, ACCESS_KEY, text.contains("AKIA")), lambda s: F.length(s["value"]) >= 20)
    hexes = found_spans(text, HEX, text.rlike(HEX))
    return F.array_sort(F.concat(_labelled(assign, "assign"), _labelled(access, "access"), _labelled(hexes, "hex")))


def with_known_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known``: the :func:`known_secrets` of each text."""
    return docs.withColumn("known", known_secrets(F.col("text")))


def text_probability(token: Column) -> Column:
    """Probability that ordinary text of this length looks as random as ``token``.

    1 for tokens that fail a randomness test or don't mix letters and digits.
    """
    token = F.translate(token, "-_", "+/")
    alphabet = reduce(
        lambda wider, a: F.when(token.rlike(f"^[{a}]+$"), F.lit(a)).otherwise(wider), reversed(ALPHABETS[:-1]), F.lit(ALPHABETS[-1])
    )

    def test(t: Column) -> Column:
        size, n = F.length(t["alphabet"]).cast("double"), F.length(t["token"]).cast("double")
        codes = t["codes"]
        squares = F.aggregate(
            F.split(t["alphabet"], ""), F.lit(0.0),
            lambda s, c: s + F.pow(n - F.length(F.replace(t["token"], c, F.lit(""))), F.lit(2.0)),
        )
        chi = squares * size / n - n
        free = size - 1
        even = chi <= free + 3 * F.sqrt(2 * free)
        # Runs of codes in the upper and lower half of the alphabet.
        high = F.transform(codes, lambda c: (c > size / 2).cast("double"))
        ones = F.aggregate(high, F.lit(0.0), lambda s, x: s + x)
        pairs = F.zip_with(F.slice(high, F.lit(1), F.size(high) - 1), F.slice(high, F.lit(2), F.size(high) - 1), lambda a, b: F.abs(a - b))
        runs = F.aggregate(pairs, F.lit(1.0), lambda s, x: s + x)
        mixed = 2 * ones * (n - ones) / n
        spread = F.sqrt(F.greatest(mixed * (mixed - 1) / (n - 1), F.lit(1e-9)))
        # Correlation of each code with the next.
        mean = F.aggregate(codes, F.lit(0.0), lambda s, x: s + x) / n
        off = F.transform(codes, lambda c: c - mean)
        power = F.aggregate(off, F.lit(1e-9), lambda s, x: s + x * x)
        lag = F.aggregate(
            F.zip_with(F.slice(off, F.lit(1), F.size(off) - 1), F.slice(off, F.lit(2), F.size(off) - 1), lambda a, b: a * b),
            F.lit(0.0), lambda s, x: s + x,
        )
        random = even & (F.abs(runs - 1 - mixed) <= 3 * spread) & (F.abs(lag / power) * F.sqrt(n) <= 3)
        excess = F.greatest(F.lit(TEXT_REPEATS) * size, F.lit(TEXT_UNEVENNESS)) - 1
        z = (chi - free - (n - 1) * excess) / F.sqrt(2 * free + 4 * (n - 1) * excess)
        # The normal distribution function, to about 0.0002; far tails level off at 1e-12.
        tail = 1 / (1 + F.exp(F.least(-(1.5976 * z + 0.07056 * z * z * z), F.lit(27.6))))
        # Chernoff's bound of the chance that text turns between letters and digits this often.
        turns = F.regexp_count(t["token"], F.lit("(?<=[0-9])[+/]*(?=[A-Za-z])|(?<=[A-Za-z])[+/]*(?=[0-9])")).cast("double")
        usual = TEXT_TURNS * n
        often = F.when(turns > usual, F.exp(F.greatest(turns - usual - turns * F.log(turns / usual), F.lit(-27.6)))).otherwise(1.0)
        # Fisher's combination of the two.
        both = tail * often
        return F.when(random, both * (1 - F.log(both))).otherwise(1.0)

    parts = F.array(F.struct(
        token.alias("token"), alphabet.alias("alphabet"),
        F.transform(F.split(token, ""), lambda c: F.position(c, alphabet).cast("double")).alias("codes"),
    ))
    mixes = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return F.when(mixes, F.element_at(F.transform(parts, test), 1)).otherwise(1.0)


def _strength(probability: Column) -> Column:
    """Tenths of powers of ten below 1."""
    return F.floor(-10 * F.log10(probability)).cast("int")


def tested_tokens(text: Column) -> Column:
    """Long tokens that mix letters and digits, as (start, end, from_byte, to_byte, strength)."""
    text = F.coalesce(text, F.lit(""))
    spans = F.filter(
        found_spans(text, TOKEN, text.rlike(TOKEN)), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    )
    return F.transform(spans, lambda s: F.struct(
        *[s[f].alias(f) for f in ("start", "end", "from_byte", "to_byte")], _strength(text_probability(s["value"])).alias("strength")
    ))


def discovery_cutoff(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> int:
    """Least strength to report so that about ``rate`` of the reported tokens are text.

    Benjamini and Hochberg's procedure over all tested tokens of the corpus,
    from their counts per strength (121 rows at most reach the driver).
    """
    tested = docs.select(F.explode(tested_tokens(F.col("text"))["strength"]).alias("strength"))
    counts = dict(tested.groupBy("strength").count().collect())
    total, reported, cutoff = sum(counts.values()), 0, 1000
    for strength in sorted(counts, reverse=True):
        reported += counts[strength]
        if total * math.pow(10, -strength / 10) <= rate * reported:
            cutoff = strength
    return cutoff


def all_secrets(known: Column, tokens: Column, cutoff: int) -> Column:
    """``known`` spans and the random ``tokens`` of at least the strength ``cutoff`` that overlap none of them, sorted."""
    random = _labelled(F.filter(tokens, lambda t: t["strength"] >= cutoff), "random")
    token, last = KINDS.index("random"), 2**31 - 1

    def apart(spans: Column) -> Column:
        # How far known spans before this one reach, and where the next one starts.
        ends = F.transform(spans, lambda s: F.when(s["kind"] == token, 0).otherwise(s["end"]))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] == token, last).otherwise(s["start"]))
        around = F.struct(
            spans.alias("spans"), running(ends, "int", F.greatest).alias("reach"), F.reverse(running(starts, "int", F.least)).alias("next")
        )
        return let(around, lambda a: F.filter(
            a["spans"],
            lambda s, i: (s["kind"] != token) | ((F.get(a["reach"], i) <= s["start"]) & (F.get(a["next"], i) >= s["end"])),
        ))

    return let(random, lambda r: F.when(F.size(r) == 0, known).otherwise(let(F.array_sort(F.concat(known, r)), apart)))


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add ``known`` and ``secrets`` (all spans), each sorted arrays of (start, kind, end, from_byte, to_byte).

    ``kind`` is a place in ``KINDS``. Tokens that overlap a known span aren't
    reported again. Missing and empty texts have no secrets. Columns of these
    two names are replaced.
    """
    cutoff = discovery_cutoff(docs, rate)
    return with_known_secrets(docs).withColumn("secrets", all_secrets(F.col("known"), tested_tokens(F.col("text")), cutoff))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each of the sorted ``spans`` (from_byte, to_byte) replaced by ``mask``; overlapping spans as one."""
    # Bytes are cut out by position without reading what lies before them.
    known = F.struct(
        text.cast("binary").alias("bytes"), spans.alias("spans"), running(F.transform(spans, lambda s: s["to_byte"]), "int", F.greatest).alias("reach")
    )

    def masked(t: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            end = F.coalesce(F.get(t["reach"], i - 1), F.lit(0))
            return F.when(s["from_byte"] >= end, F.substring(t["bytes"], end + 1, s["from_byte"] - end).cast("string"))

        end = F.coalesce(F.try_element_at(t["reach"], F.lit(-1)), F.lit(0))
        rest = F.substring(t["bytes"], end + 1, F.octet_length(t["bytes"])).cast("string")
        return F.array_join(F.concat(F.transform(t["spans"], before), F.array(rest)), mask)

    return let(known, masked)


def masked_text(text: Column, cutoff: int) -> Column:
    """``text`` with its secrets masked; unchanged if it has none."""
    spans = all_secrets(known_secrets(text), tested_tokens(text), cutoff)
    return let(spans, lambda s: F.when(F.size(s) > 0, mask_spans(text, s)).otherwise(text))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, their digest, and all spans."""
    docs = spark.read.parquet(table_file(data_dir, "documents")).select("doc_id", "text")

    def number(kind: str) -> Column:
        found = F.filter("known", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(found).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id", *map(number, KINDS[:3]), F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans")
    )

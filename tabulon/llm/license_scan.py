"""Licence notices in texts, found through a positional index of rare words.

Every known notice and phrase is indexed by those of its words that occur in the
fewest documents of the corpus, each with its place in the notice. These words
are looked up in a table of postings wherever they stand in a text. Where they
agree on the place at which a notice would begin, its key phrase is verified.
Only Spark's own functions run on the data, and the table may hold any number of
notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.arrays import let
from tabulon.session import checkpoint_root
from tabulon.sources.readers import table_file

# Phrases whose every place is reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Standard notices: label, notice, and the phrase that must stand in it.
NOTICES = [
    ("agpl-3", "gnu affero general public license version 3", "gnu affero general public license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("gpl-2", "gnu general public license version 2", "general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl-2", "mozilla public license v 2 0", "mozilla public license"),
]
# The header of source files names the version after the publisher; all of it must stand there, as other licences share its parts.
NOTICES += [
    (label, header, header)
    for label, name, version in [("agpl-3", "affero general", 3), ("gpl-2", "general", 2), ("gpl-3", "general", 3)]
    for choice in ("either version", "version")
    for header in [f"gnu {name} public license as published by the free software foundation {choice} {version} of the license"]
]
# Words of a notice that are looked up; all of them must stand in place.
RARE_WORDS = 2
# Characters that separate words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none if it is missing."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), BETWEEN, " "))
    lowered = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(lowered, " "))


def notice_table(spark: SparkSession) -> DataFrame:
    """``(notice, label, is_phrase, parts, key_place, key_size)``: what to look for.

    ``parts`` are the words, of which ``key_size`` from ``key_place`` on must
    all stand in a text. Of a phrase, every word must.
    """
    rows = []
    for label, notice, key in [(label, phrase, None) for phrase, label in PHRASES.items()] + NOTICES:
        parts, must = notice.split(), (key or notice).split()
        place = next(i for i in range(len(parts)) if parts[i : i + len(must)] == must)
        rows.append((len(rows), label, key is None, parts, place, len(must)))
    return spark.createDataFrame(rows, "notice int, label string, is_phrase boolean, parts array<string>, key_place int, key_size int")


def rare_postings(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """``(word, notice, place, needed)``: the words of each notice that the fewest of all ``docs(text)`` hold.

    ``needed`` is how many of its words are listed. Words that no document
    holds are left out, and with one of its key phrase the whole notice.
    """
    vocabulary = sorted({word for row in notices.select("parts").collect() for word in row.parts})
    held = F.array_intersect(text_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    documents = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    documents = documents.checkpoint()
    key = F.explode(F.slice("parts", F.col("key_place") + 1, F.col("key_size")))
    nowhere = notices.select("notice", key.alias("word")).join(documents, "word", "left_anti")
    notices = notices.join(nowhere, "notice", "left_anti")
    places = notices.select("notice", F.posexplode("parts").alias("place", "word")).groupBy("notice", "word").agg(F.min("place").alias("place"))
    rarest = F.row_number().over(Window.partitionBy("notice").orderBy("documents", "place"))
    listed = places.join(documents, "word").withColumn("rank", rarest).where(F.col("rank") <= RARE_WORDS)
    return listed.withColumn("needed", F.max("rank").over(Window.partitionBy("notice"))).select("word", "notice", "place", "needed")


def _checked(found: Column) -> Column:
    """For each of ``begins`` where the key phrase stands: ``place`` and the share of the notice's words there."""

    def look(begin: Column) -> Column:
        # A notice may begin before the text does.
        hits = F.transform(found["parts"], lambda part, i: F.coalesce(F.get(found["words"], begin + i) == part, F.lit(False)))
        return let(hits, lambda h: F.struct(
            begin.alias("place"), (F.size(F.filter(h, lambda x: x)) / F.size(h)).alias("share"),
            F.forall(F.slice(h, found["key_place"] + 1, found["key_size"]), lambda x: x).alias("verified"),
        ))

    return F.filter(F.transform(found["begins"], look), lambda c: c["verified"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Phrases and notices in ``docs(doc_id, text)``.

    Output, one row per input row: ``doc_id``, ``n_words``, ``places`` (where
    phrases start), the distinct sorted ``phrase_labels`` and ``labels``, and
    ``score``: 1 with a phrase, else the best notice's share of words found.
    Missing and empty texts have no words and no labels.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    notices = notice_table(spark)
    # Both tables are as small as the collection of notices.
    postings = rare_postings(docs, notices).checkpoint()
    together = [sorted(row.words) for row in postings.groupBy("notice").agg(F.collect_set("word").alias("words")).collect()]
    wanted = sorted({word for words in together for word in words})
    notice_words = F.array(*[F.array(*map(F.lit, words)) for words in together]).cast("array<array<string>>")
    none = F.array().cast("array<struct<word:string,at:int>>")

    def spots(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(wanted), i)), lambda i: i.isNotNull())
        found = F.transform(at, lambda i: F.struct(F.get(words, i).alias("word"), i.alias("at")))

        def kept(found: Column) -> Column:
            # Only a text with all words looked up for some notice can hold one.
            held = F.array_distinct(found["word"])
            some = (F.size(found) > 0) & F.exists(notice_words, lambda n: F.size(F.array_except(n, held)) == 0)
            return let(some, lambda s: F.struct(
                F.size(words).cast("long").alias("n_words"), F.when(s, words).alias("words"), F.when(s, found).otherwise(none).alias("spots")
            ))

        return let(found, kept)

    scanned = docs.select("doc_id", let(text_words(F.col("text")), spots).alias("s"))
    scanned = scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*").checkpoint()
    begins = (
        scanned.select("row", F.inline("spots"))
        .join(F.broadcast(postings), "word")
        .groupBy("row", "notice", (F.col("at") - F.col("place")).alias("begin"))
        .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
        .groupBy("row", "notice")
        .agg(F.collect_list("begin").alias("begins"))
    )
    looked = begins.join(F.broadcast(notices), "notice").join(scanned.select("row", "words"), "row")
    found = looked.select(
        "row", "label", "is_phrase", let(F.struct("begins", "parts", "words", "key_place", "key_size"), _checked).alias("found")
    ).where(F.size("found") > 0)
    phrase = F.col("is_phrase")
    per_text = found.groupBy("row").agg(
        F.array_sort(F.flatten(F.collect_list(F.when(phrase, F.col("found.place"))))).alias("places"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max(F.when(phrase, 1.0).otherwise(F.array_max("found.share"))).alias("score"),
    )
    none = {"places": "array<int>", "phrase_labels": "array<string>", "labels": "array<string>"}
    return scanned.select("row", "doc_id", "n_words").join(per_text, "row", "left").select(
        "doc_id", "n_words", *[F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in none.items()], F.coalesce("score", F.lit(0.0)).alias("score")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = find_licenses(spark.read.parquet(table_file(data_dir, "documents")))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )

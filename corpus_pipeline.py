"""From raw documents to packed training sequences, in five stages.

Each stage works on everything the one before it kept:

1. quality rules remove poor documents;
2. near duplicates are reduced to one document of each group;
3. secrets are masked in the texts;
4. sources are mixed to their target sizes, repeating or leaving out documents;
5. the documents are packed into sequences of at most 2048 tokens.

``STAGES`` lists them as (name, function); a function takes the session, the
documents and the folder of the raw tables. All but the last return the
columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.near_duplicates import duplicate_classes
from tabulon.llm.packing import TOKENIZER, pack
from tabulon.llm.quality_rules import fit_rules, judge
from tabulon.llm.secret_scan import discovery_cutoff, masked_text
from tabulon.llm.source_mixing import cycled_weights, mix_sources, word_count
from tabulon.llm.token_counts import tokenizer_file
from tabulon.session import table_path
from tabulon.sources.readers import table_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject; an empty or missing text is rejected."""
    rules = fit_rules(docs, spark.read.parquet(table_file(data_dir, "labels")))
    return judge(docs, rules, "_judged").where("_judged.kept").select(*docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, doc)``: the documents as structs, with numbers that stay, as they are written once.

    A ``doc_id`` may be missing or repeated; a row number never is.
    """
    path = table_path(spark, f"rows-{uuid.uuid4().hex}")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are compared by their texts alone: different documents that share a
    ``doc_id`` all stay, and of a repeated row one stays.
    """
    rows = numbered(spark, docs)
    repeats = duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("doc_id != class_id")
    return rows.join(repeats.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the new text. All documents stay."""
    # Columns keep their names inside a struct, so none can clash.
    masked = docs.select(F.struct("*").alias("doc"), masked_text(F.col("text"), discovery_cutoff(docs)).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("text") != F.col("doc.text"), F.length("text")).otherwise(F.col("doc.n_chars"))
        new["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return masked.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes.

    Each row is drawn for itself, also where ``doc_id`` is missing or repeated.
    """
    rows = numbered(spark, docs)
    sized = rows.select("doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size"), "row").checkpoint()
    mixed = mix_sources(sized, cycled_weights(sized), carry=("row",))
    copies = mixed.where("copies > 0").select("row", F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("copies"))
    return rows.join(copies, "row").select("doc", F.explode("copies")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_file(data_dir, "documents"))
    name = f"corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = table_path(spark, name, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Review text: clause and word n-grams, frequent n-grams and a star model.

Tokenising and n-gram building use Spark's built-in string and array
functions, evaluated in the JVM with no Python per row; the star model uses
Spark ML's distributed estimators.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.dates import try_timestamp_ntz
from tabulon.functions.lists import clean_pieces, raw_pieces
from tabulon.functions.text import with_ngrams, word_tokens
from tabulon.operators.keywords import distinct_words, key_words
from tabulon.session import checkpoint_root
from tabulon.sources.readers import read_table

NGRAM_SIZE = 5
TOP_NGRAMS = 100
KEY_WORDS = 20
# Characters of text whose n-grams one task counts, and the slices these come in.
TASK_CHARS = 4_000_000
TASK_SLICES = 16


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def review_clause_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-grams of the comma-separated pieces of each review, kept exactly.

    Splitting at commas gives runs of clauses rather than words; pieces keep
    their spaces and empty pieces count.
    """
    return with_ngrams(_reviews(spark, data_dir), raw_pieces("text"), "ngrams", ["review_id"], NGRAM_SIZE)


def review_word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word five-grams of each review (words are runs of non-white-space)."""
    return with_ngrams(_reviews(spark, data_dir), word_tokens("text"), "ngrams", ["review_id"], NGRAM_SIZE)


def top_review_word_ngrams(spark: SparkSession, data_dir: str, k: int = TOP_NGRAMS) -> DataFrame:
    """The ``k`` most frequent lower-cased word five-grams over all reviews.

    Occurrences are counted within slices of the reviews first, then over all
    slices. The length of all texts sets the number of tasks, so that a task's
    share stays the same however many reviews there are. The top ``k`` is a
    distributed top-k (each task keeps its best ``k``), and only those ``k``
    rows are ranked.
    """
    texts = _reviews(spark, data_dir).select("review_id", "text")
    tasks = ceil(((texts.agg(F.sum(F.length("text"))).first()[0] or 0) + 1) / TASK_CHARS)
    # Several slices for each task even out their sizes.
    sliced = texts.withColumn("_slice", F.pmod(F.xxhash64("review_id", "text"), F.lit(tasks * TASK_SLICES))).drop("review_id")
    lowered = with_ngrams(sliced.repartition(tasks, "_slice"), word_tokens(F.lower("text")), "_grams", ["_slice"], NGRAM_SIZE)
    # explode_outer keeps the optimiser from copying the n-gram expression
    # into an inferred "non-empty" filter below the tokenising projection,
    # which would tokenise every review once per n-gram.
    grams = lowered.select("_slice", F.explode_outer("_grams").alias("ngram")).filter(F.col("ngram").isNotNull())
    within = grams.groupBy("_slice", "ngram").agg(F.count(F.lit(1)).alias("_n"))
    counts = within.repartition(tasks, "ngram").groupBy("ngram").agg(F.sum("_n").alias("num_occurrences"))
    order = [F.desc("num_occurrences"), F.asc("ngram")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ngram",
        F.col("num_occurrences").cast("bigint").alias("num_occurrences"),
    )


def category_key_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that most set the reviews of each business category apart from all other reviews.

    Words are counted per business before its categories come in, so a review
    isn't repeated for each of them.
    """
    checkpoint_root(spark)
    reviews = _reviews(spark, data_dir).select("business_id", distinct_words("text").alias("words"))
    # A NULL word counts the reviews themselves.
    words = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("words")))
    counts = reviews.select("business_id", words.alias("word")).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("word").agg(F.sum("n").alias("total")).checkpoint()
    texts = totals.where("word IS NULL").select("total").first()
    categories = read_table(spark, data_dir, "businesses").select(
        "business_id", F.explode(F.array_distinct(clean_pieces("categories"))).alias("group")
    )
    uses = counts.join(categories, "business_id").groupBy("group", "word").agg(F.sum("n").alias("n")).checkpoint()
    sizes = uses.where("word IS NULL").select("group", F.col("n").alias("size"))
    found = key_words(uses, sizes, totals, texts.total if texts else 0, KEY_WORDS)
    return found.select(F.col("group").alias("category"), "rank", "word", F.col("n").alias("num_reviews"), "score")


# --------------------------------------------------------------- star model

# Reviews written before this day train the model; the others are rated by it.
FIRST_RATED_DAY = "2021-01-01"
STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def star_model_pipeline(num_features: int = 1 << 18, reg_param: float = 0.1) -> Pipeline:
    """Lower-cased word tokens -> hashed term counts -> TF-IDF -> multinomial
    logistic regression on ``label`` (stars minus one), run until it converges.

    The default ``reg_param`` had the best accuracy on held-out reviews.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[\s,.!?;:]+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
            LogisticRegression(family="multinomial", maxIter=1000, regParam=reg_param),
        ]
    )


def review_stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stars of the newer rated reviews, from a model of the older ones' texts.

    Every review with stars from before ``FIRST_RATED_DAY`` trains the model.
    Output: ``review_no`` and ``predicted_stars`` (1.0 to 5.0) for all others.
    A prediction depends on the text alone; a missing text counts as empty.
    With nothing to learn from, every prediction is 5.0, the usual rating.
    """
    written = F.coalesce(try_timestamp_ntz("date") < F.lit(FIRST_RATED_DAY).cast("timestamp_ntz"), F.lit(False))
    reviews = read_table(spark, data_dir, "rated_reviews").select(
        "review_no",
        "stars",
        F.coalesce(F.col("text"), F.lit("")).alias("_text"),
        (written & F.col("stars").isNotNull()).alias("_known"),
    )
    train = reviews.filter(F.col("_known") & F.col("stars").isin(*STARS)).select("_text", (F.col("stars") - 1).alias("label"))
    rest = reviews.filter(~F.col("_known"))
    if train.isEmpty():
        return rest.select("review_no", F.lit(5.0).alias("predicted_stars"))
    scored = star_model_pipeline().fit(train).transform(rest.select("review_no", "_text"))
    return scored.select("review_no", (F.col("prediction") + F.lit(1.0)).alias("predicted_stars"))

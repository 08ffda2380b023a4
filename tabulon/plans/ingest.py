"""Ingest jobs: read a raw export with its declared schema, validate, type the
time columns, and write the cleaned table with a quarantine beside it.

Nothing is trimmed, recased or filled: a value either passes as stored or
the whole row is quarantined with the names of the rules it broke. Each job
returns the written table of accepted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructField, StructType, TimestampNTZType

from tabulon.functions.dates import DAY_FORMAT, parses_as_timestamp, try_date, try_timestamp_ntz
from tabulon.functions.lists import strip_space
from tabulon.operators.validate import read_valid, write_validated
from tabulon.session import input_digest, table_path
from tabulon.sources.readers import read_table
from tabulon.sources.schemas import AIR_QUALITY, BUSINESSES, CHECKINS, POLLUTANTS, REVIEWERS, REVIEWS, TIPS

# Star ratings a listing can show: 1.0 to 5.0 in half steps.
HALF_STARS = tuple(x / 2 for x in range(2, 11))
# Star ratings a review can give: whole stars 1 to 5.
WHOLE_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _null_or(c: str, cond: Column) -> Column:
    return F.col(c).isNull() | cond


def _non_negative(*cols: str) -> dict[str, Column]:
    return {f"{c} is negative": _null_or(c, F.col(c) >= 0) for c in cols}


def ingested_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the ingested table ``name`` of one input folder lies, with its quarantine."""
    return table_path(spark, "tables", f"{name}-{input_digest(data_dir)}")


def _ingest(
    spark: SparkSession, data_dir: str, df: DataFrame, rules: dict[str, Column], name: str, schema: StructType
) -> DataFrame:
    path = ingested_path(spark, data_dir, name)
    write_validated(df, rules, path)
    return read_valid(spark, path, schema)


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the business export and write the business table."""
    rules = {
        "business_id is missing": F.col("business_id").isNotNull(),
        "stars is not a half star from 1 to 5": _null_or("stars", F.col("stars").isin(*HALF_STARS)),
        "is_open is not 0 or 1": _null_or("is_open", F.col("is_open").isin(0, 1)),
        **_non_negative("review_count"),
    }
    return _ingest(spark, data_dir, read_table(spark, data_dir, "businesses"), rules, "businesses", BUSINESSES)


def ingest_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the member export and write the member table; friend lists stay as text."""
    rules = {
        "user_id is missing": F.col("user_id").isNotNull(),
        "average_stars is outside 1 to 5": _null_or(
            "average_stars", F.col("average_stars").between(1.0, 5.0)
        ),
        **_non_negative("review_count", "useful", "fans"),
    }
    return _ingest(spark, data_dir, read_table(spark, data_dir, "reviewers"), rules, "reviewers", REVIEWERS)


TIP_TABLE = StructType([*TIPS.fields, StructField("tip_time", TimestampNTZType(), True)])


def ingest_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tips, add ``tip_time`` and write the tip table; repeats are kept."""
    tips = read_table(spark, data_dir, "tips").withColumn("tip_time", try_timestamp_ntz("date"))
    rules = {
        "user_id is missing": F.col("user_id").isNotNull(),
        "business_id is missing": F.col("business_id").isNotNull(),
        "date is not yyyy-MM-dd HH:mm:ss": F.col("tip_time").isNotNull(),
        "compliment_count is missing or negative": F.col("compliment_count") >= 0,
    }
    return _ingest(spark, data_dir, tips, rules, "tips", TIP_TABLE)


CHECKIN_TABLE = StructType(
    [*CHECKINS.fields, StructField("checkin_times", ArrayType(TimestampNTZType(), True), True)]
)


def ingest_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate check-in lists, parse every time and write the check-in table.

    ``checkin_times`` holds the trimmed, non-empty pieces in list order,
    repeats kept; a row is rejected when any such piece fails to parse.
    """
    pieces = F.filter(F.transform(F.split("date", ","), strip_space), lambda x: x != F.lit(""))
    rows = read_table(spark, data_dir, "checkins").withColumn("_pieces", pieces)
    rules = {
        "business_id is missing": F.col("business_id").isNotNull(),
        "a time is not yyyy-MM-dd HH:mm:ss": F.col("_pieces").isNull()
        | F.forall("_pieces", lambda x: parses_as_timestamp(x)),
    }
    typed = rows.withColumn(
        "checkin_times",
        F.when(
            F.forall("_pieces", lambda x: parses_as_timestamp(x)),
            F.transform("_pieces", lambda x: F.to_timestamp_ntz(x, F.lit("yyyy-MM-dd HH:mm:ss"))),
        ),
    )
    return _ingest(spark, data_dir, typed, rules, "checkins", CHECKIN_TABLE)


REVIEW_TABLE = StructType([*REVIEWS.fields, StructField("review_time", TimestampNTZType(), True)])


def review_rules() -> dict[str, Column]:
    """Rules a review row must pass (expects ``review_time`` already parsed)."""
    return {
        "review_id is missing": F.col("review_id").isNotNull(),
        "user_id is missing": F.col("user_id").isNotNull(),
        "business_id is missing": F.col("business_id").isNotNull(),
        "stars is not a whole star from 1 to 5": F.col("stars").isin(*WHOLE_STARS),
        "date is not yyyy-MM-dd HH:mm:ss": F.col("review_time").isNotNull(),
        **_non_negative("useful", "funny", "cool"),
    }


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reviews, add ``review_time`` and write the review table; text is untouched."""
    reviews = read_table(spark, data_dir, "reviews").withColumn("review_time", try_timestamp_ntz("date"))
    return _ingest(spark, data_dir, reviews, review_rules(), "reviews", REVIEW_TABLE)


MEASUREMENT_TABLE = StructType([*AIR_QUALITY.fields, StructField("measured_on", DateType(), True)])


def measurement_rules() -> dict[str, Column]:
    """Rules a monitor report must pass (expects ``measured_on`` already parsed)."""
    rules = {f"date is not {DAY_FORMAT}": F.col("measured_on").isNotNull()}
    for p in POLLUTANTS:
        rules.update(_non_negative(f"{p}_aqi"))
        hour = f"{p}_1st_max_hour"
        rules[f"{hour} is outside 0 to 23"] = _null_or(hour, F.col(hour).between(0, 23))
    return rules


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate monitor reports, add ``measured_on`` and write the measurement table."""
    reports = read_table(spark, data_dir, "air_quality").withColumn("measured_on", try_date("date"))
    return _ingest(spark, data_dir, reports, measurement_rules(), "air_quality", MEASUREMENT_TABLE)

"""Declared schemas of the six raw tables.

Reading with a declared schema skips inference (one scan fewer per read) and
fixes the column types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L = StringType(), DoubleType(), LongType()

BUSINESSES = _schema(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L), ("categories", S),
)

REVIEWERS = _schema(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S),
    ("friends", S), ("useful", L), ("fans", L), ("average_stars", D),
)

TIPS = _schema(
    ("user_id", S), ("business_id", S), ("text", S), ("date", S),
    ("compliment_count", L),
)

CHECKINS = _schema(("business_id", S), ("date", S))

REVIEWS = _schema(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S),
)

# The four pollutants of the monitor table, in the order their columns appear.
POLLUTANTS = ("o3", "co", "so2", "no2")

# Pollutant order used by every per-pollutant output.
MEASURE_ORDER = ("no2", "o3", "so2", "co")

# Suffixes of the four per-pollutant measure columns, e.g. no2_mean.
MEASURE_SUFFIXES = ("mean", "1st_max_value", "1st_max_hour", "aqi")

AIR_QUALITY = _schema(
    ("date", S), ("address", S), ("state", S), ("county", S), ("city", S),
    *[
        field
        for p in POLLUTANTS
        for field in (
            (f"{p}_mean", D), (f"{p}_1st_max_value", D),
            (f"{p}_1st_max_hour", L), (f"{p}_aqi", L),
        )
    ],
    ("year", L), ("month", L), ("day", L),
)

AQI_COLUMNS = tuple(f"{p}_aqi" for p in MEASURE_ORDER)
PLACE_COLUMNS = ("state", "county", "city")
CALENDAR_COLUMNS = ("year", "month", "day")

TIP_ARRIVALS = _schema(
    ("arrival_no", L), ("batch_no", L), ("user_id", S), ("business_id", S), ("date", S), ("compliment_count", L)
)
RATED_REVIEWS = _schema(("review_no", L), ("user_id", S), ("business_id", S), ("stars", D), ("text", S), ("date", S))

TABLES: dict[str, StructType] = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "tips": TIPS,
    "checkins": CHECKINS,
    "reviews": REVIEWS,
    "air_quality": AIR_QUALITY,
    "tip_arrivals": TIP_ARRIVALS,
    "rated_reviews": RATED_REVIEWS,
}

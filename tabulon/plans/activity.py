"""Review-site activity: ratings by state, tips, check-ins and their joins.

Every job reads the raw exports from ``data_dir``. Activity tables are
aggregated to one row per business *before* they meet the business table,
so joins move one row per business instead of every review, tip or
check-in, and a business with a large share of the activity is reduced by
map-side partial aggregation first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.dates import iso_timestamp_ntz, try_timestamp_ntz
from tabulon.functions.lists import clean_pieces, count_raw_pieces, strip_space
from tabulon.functions.stats import stddev
from tabulon.operators.columns import remove_rows
from tabulon.operators.ranking import dense_positions, ntile_global, ntile_within
from tabulon.operators.sketches import approx_count_distinct_by, approx_percentiles
from tabulon.operators.stats import (
    group_count,
    group_count_distinct,
    merge_moments,
    moment_parts,
    percentiles,
    with_empty_periods,
)
from tabulon.session import checkpoint_root
from tabulon.sources.readers import read_table

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def _tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tips")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


# ------------------------------------------------------------------ ratings


def state_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of business stars per stored state value.

    States are compared as stored (case and spaces matter); NULL is a group.
    """
    return _businesses(spark, data_dir).groupBy("state").agg(
        F.avg("stars").cast("double").alias("avg_stars"),
        stddev("stars").cast("double").alias("stddev_stars"),
    )


def state_code_star_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business star statistics per normalised state code.

    The stored state is trimmed of surrounding white space and upper-cased,
    so ``'AZ'``, ``' az'`` and ``'AZ '`` form one group; ``num_spellings``
    counts the distinct stored values merged into it. NULL stays a group.
    """
    biz = _businesses(spark, data_dir).select(
        F.upper(strip_space("state")).alias("state_code"), "state", "stars"
    )
    return biz.groupBy("state_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_businesses"),
        F.count_distinct("state").cast("bigint").alias("num_spellings"),
        F.avg("stars").cast("double").alias("avg_stars"),
        stddev("stars").cast("double").alias("stddev_stars"),
    )


def review_star_stats_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample deviation of review stars per business state.

    Reviews are first reduced to exact moment parts per business, joined to
    the business's state, and merged per state.
    """
    parts = moment_parts(_reviews(spark, data_dir), ["business_id"], "stars")
    placed = parts.join(_businesses(spark, data_dir).select("business_id", "state"), "business_id")
    merged = merge_moments(placed.drop("business_id"), ["state"])
    return merged.select(
        "state",
        F.col("num_rows").alias("num_reviews"),
        F.col("mean").alias("avg_stars"),
        F.col("stddev").alias("stddev_stars"),
    )


# --------------------------------------------------------------------- tips


def tip_counts_by_business_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rows per (business, member) pair, repeats included.

    The column is named ``num_user_tipped`` for compatibility with existing
    reports, although the value counts tips per pair.
    """
    return group_count(_tips(spark, data_dir), ["business_id", "user_id"], "num_user_tipped")


def business_tipper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members who tipped each business.

    Planned as distinct (business, member) pairs, then partial counts per
    business, so a heavily tipped business is counted map-side.
    """
    return group_count_distinct(_tips(spark, data_dir), ["business_id"], "user_id", "num_user_tipped")


def user_tipped_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses each member tipped."""
    return group_count_distinct(_tips(spark, data_dir), ["user_id"], "business_id", "num_businesses")


def approx_business_tipper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tipping members per business (HyperLogLog++, ~2% error)."""
    return approx_count_distinct_by(
        _tips(spark, data_dir), ["business_id"], "user_id", "num_user_tipped_est"
    )


# ----------------------------------------------------------------- check-ins


def checkin_count_frame(checkins: DataFrame) -> DataFrame:
    """``(business_id, num_checkin)``: list entries per business.

    A row's entries are its comma-separated pieces (``''`` is one entry and
    repeats count); rows with a NULL list are ignored, and the counts of a
    business's rows add up. Pieces are counted from the string length, so no
    list is unpacked.
    """
    return (
        checkins.filter(F.col("date").isNotNull())
        .groupBy("business_id")
        .agg(F.sum(count_raw_pieces("date")).cast("bigint").alias("num_checkin"))
    )


def checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in entries per business."""
    return checkin_count_frame(_checkins(spark, data_dir))


def checkin_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, interpolated 10th to 90th percentiles of check-ins per business.

    One percentile aggregate with nine probabilities; its buffer holds one
    entry per distinct count, and counts have few distinct values.
    """
    return percentiles(checkin_count_frame(_checkins(spark, data_dir)), "num_checkin", DECILES)


def approx_checkin_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles of check-ins per business, each an actual count."""
    counts = checkin_count_frame(_checkins(spark, data_dir))
    out = approx_percentiles(counts, "num_checkin", DECILES)
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in out.columns])


def checkin_buckets_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count buckets over all businesses, fewest check-ins first."""
    counts = checkin_count_frame(_checkins(spark, data_dir))
    out = ntile_global(counts, ["num_checkin", "business_id"], 10, "bucket_number")
    return out.select("business_id", "num_checkin", "bucket_number")


def checkin_buckets_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-count check-in buckets within each stored state value."""
    counts = checkin_count_frame(_checkins(spark, data_dir))
    placed = counts.join(_businesses(spark, data_dir).select("business_id", "state"), "business_id")
    out = ntile_within(placed, ["state"], ["num_checkin", "business_id"], 10, "bucket_number")
    return out.select("business_id", "state", "num_checkin", "bucket_number")


def checkin_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's 1-based place in ascending check-in order (ties by id)."""
    counts = checkin_count_frame(_checkins(spark, data_dir))
    out = dense_positions(counts, ["num_checkin", "business_id"], out="sorted_position")
    return out.select("business_id", "num_checkin", "sorted_position")


def sorted_checkin_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each check-in row's trimmed, non-empty times as an ascending array."""
    rows = _checkins(spark, data_dir).filter(F.col("date").isNotNull())
    return rows.select("business_id", F.array_sort(clean_pieces("date")).alias("times"))


def checkin_time_frame(checkins: DataFrame) -> DataFrame:
    """One row per parsed check-in time, as ``checkin_time`` (TIMESTAMP_NTZ).

    Pieces are trimmed and empty ones dropped; pieces that do not parse as
    ``yyyy-MM-dd HH:mm:ss`` are left out. The explode is pipelined with the
    aggregate that follows it, which combines per task before any shuffle.
    """
    pieces = checkins.filter(F.col("date").isNotNull()).select(
        F.explode(clean_pieces("date")).alias("_piece")
    )
    return pieces.select(try_timestamp_ntz("_piece").alias("checkin_time")).filter(
        F.col("checkin_time").isNotNull()
    )


def checkin_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per calendar year, zero for empty years inside the range."""
    times = checkin_time_frame(_checkins(spark, data_dir))
    per_year = times.groupBy(F.year("checkin_time").alias("year")).agg(
        F.count(F.lit(1)).alias("num_checkins")
    )
    out = with_empty_periods(per_year, "year", F.lit(1))
    return out.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("num_checkins", F.lit(0)).cast("bigint").alias("num_checkins"),
    )


def checkin_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per (weekday 1=Monday..7, hour 0..23); all 168 cells present."""
    times = checkin_time_frame(_checkins(spark, data_dir))
    cells = times.groupBy(
        (F.weekday("checkin_time") + 1).alias("weekday"), F.hour("checkin_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("num_checkins"))
    grid = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).alias("weekday"), (F.col("id") % 24).alias("hour")
    )
    out = grid.join(cells, ["weekday", "hour"], "left")
    return out.select(
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        F.coalesce("num_checkins", F.lit(0)).cast("bigint").alias("num_checkins"),
    )


def open_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews without those of closed businesses; reviews of unlisted businesses stay."""
    closed = _businesses(spark, data_dir).filter(F.col("is_open") == 0)
    return remove_rows(_reviews(spark, data_dir), closed, ["business_id"])


# --------------------------------------------------------------- categories


def business_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: listed businesses, their mean stars and summed review counts.

    Category lists are split at commas and trimmed, empty pieces dropped, and a
    category repeated within one listing counts once for it. The explode runs
    on the two projected columns and the aggregate combines per task first,
    so a category shared by most businesses is never gathered in one task.
    """
    biz = _businesses(spark, data_dir).filter(F.col("categories").isNotNull())
    cats = biz.select(
        "business_id",
        "stars",
        "review_count",
        F.explode(F.array_distinct(clean_pieces("categories"))).alias("category"),
    )
    return cats.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_businesses"),
        F.avg("stars").cast("double").alias("avg_stars"),
        F.sum("review_count").cast("bigint").alias("total_review_count"),
    )


def review_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars per calendar month of the review time.

    Times are read as ``yyyy-MM-dd HH:mm:ss`` (unparsable ones are left out);
    every month from the first to the last appears, with 0 reviews and NULL
    mean stars when empty.
    """
    months = _reviews(spark, data_dir).select(
        F.date_trunc("month", try_timestamp_ntz("date")).alias("_m"), "stars"
    ).filter(F.col("_m").isNotNull())
    per_month = months.groupBy(F.to_date("_m").alias("month")).agg(
        F.count(F.lit(1)).alias("num_reviews"), F.avg("stars").alias("avg_stars")
    )
    out = with_empty_periods(per_month, "month", F.expr("INTERVAL 1 MONTH"))
    return out.select(
        "month",
        F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"),
        F.col("avg_stars").cast("double").alias("avg_stars"),
    )


# ------------------------------------------------------------ combinations


def _activity_per_business(spark: SparkSession, data_dir: str, with_details: bool = True) -> DataFrame:
    """One row per business id with any activity: review, tip and check-in counts.

    Each source is aggregated on its own (hash-partitioned by business id),
    then the three are full-outer-joined on the same key. ``with_details``
    adds the mean review stars and the distinct tippers (the latter costs a
    second aggregation of the tips).
    """
    review_aggs = [F.count(F.lit(1)).alias("num_reviews")]
    tip_aggs = [F.count(F.lit(1)).alias("num_tips")]
    if with_details:
        review_aggs.append(F.avg("stars").alias("avg_review_stars"))
        tip_aggs.append(F.count_distinct("user_id").alias("num_tippers"))
    reviews = _reviews(spark, data_dir).groupBy("business_id").agg(*review_aggs)
    tips = _tips(spark, data_dir).groupBy("business_id").agg(*tip_aggs)
    checkins = checkin_count_frame(_checkins(spark, data_dir))
    return (
        reviews.join(tips, "business_id", "full")
        .join(checkins, "business_id", "full")
        .filter(F.col("business_id").isNotNull())
    )


def business_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business row: rating, reviews, tips, tippers and check-ins."""
    activity = _activity_per_business(spark, data_dir)
    biz = _businesses(spark, data_dir).select("business_id", "state", "stars")
    out = biz.join(activity, "business_id", "left")
    return out.select(
        "business_id",
        "state",
        "stars",
        F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"),
        F.col("avg_review_stars").cast("double").alias("avg_review_stars"),
        F.coalesce("num_tips", F.lit(0)).cast("bigint").alias("num_tips"),
        F.coalesce("num_tippers", F.lit(0)).cast("bigint").alias("num_tippers"),
        F.coalesce("num_checkin", F.lit(0)).cast("bigint").alias("num_checkin"),
    )


def state_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored state value: businesses, and the reviews, tips and check-ins
    of those businesses.

    The business table is read once and grouped by (business, state): the
    row counts give the number of businesses per state, and activity is
    matched to each distinct pair, so a business listed twice in one state
    does not count its activity twice.
    """
    pairs = _businesses(spark, data_dir).groupBy("business_id", "state").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    activity = _activity_per_business(spark, data_dir, with_details=False)
    placed = pairs.join(activity, "business_id", "left")
    per_state = placed.groupBy("state").agg(
        F.sum("_rows").alias("num_businesses"),
        F.sum("num_reviews").alias("num_reviews"),
        F.sum("num_tips").alias("num_tips"),
        F.sum("num_checkin").alias("num_checkins"),
    )
    return per_state.select(
        "state",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("num_businesses", "num_reviews", "num_tips", "num_checkins")
        ],
    )


# ------------------------------------------------------- arrivals and unknown ids

# Arrival numbers per window; a window is sorted in one task.
ARRIVAL_BLOCK = 1 << 20


def tip_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips that arrived after a later-written one, with the latest time seen before.

    The latest time so far is the larger of the maximum over the earlier
    blocks of arrival numbers and the running maximum within the tip's own
    block, so no task sorts all tips. Unreadable times are never late and
    never count as seen.
    """
    tips = read_table(spark, data_dir, "tip_arrivals").select(
        "arrival_no", "batch_no", "user_id", "business_id",
        try_timestamp_ntz("date").alias("tip_time"), F.floor(F.col("arrival_no") / ARRIVAL_BLOCK).alias("_block"),
    )
    # One row per block of a million arrivals.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tips.groupBy("_block").agg(F.max("tip_time").alias("_latest"))
    blocks = blocks.select("_block", F.max("_latest").over(earlier).alias("_before"))
    before = Window.partitionBy("_block").orderBy("arrival_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = tips.withColumn("_running", F.max("tip_time").over(before)).join(blocks, "_block")
    late = seen.withColumn("latest_seen", F.greatest("_before", "_running")).filter("tip_time < latest_seen")
    seconds = F.timestamp_diff("SECOND", F.col("tip_time"), F.col("latest_seen"))
    return late.select(
        "arrival_no", "batch_no", "user_id", "business_id", "tip_time", "latest_seen", seconds.alias("seconds_late")
    )


def unknown_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and member ids that activity uses but their own tables lack, with the uses of each.

    Uses are counted per id before the known ids are removed.
    """
    reviewers = read_table(spark, data_dir, "reviewers")
    friends = reviewers.select(F.explode(clean_pieces("friends", ("None",))).alias("id"))
    uses = {
        "num_reviews": _reviews(spark, data_dir),
        "num_tips": _tips(spark, data_dir),
        "num_checkin_rows": _checkins(spark, data_dir),
    }
    used = [
        rows.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.lit(name).alias("_use"))
        for kind, key in (("business", "business_id"), ("member", "user_id"))
        for name, rows in uses.items()
        if key in rows.columns
    ]
    used.append(friends.select(F.lit("member").alias("kind"), "id", F.lit("num_friend_entries").alias("_use")))
    counts = reduce(DataFrame.unionByName, used).filter("id IS NOT NULL").groupBy("kind", "id").agg(
        *[F.count_if(F.col("_use") == name).alias(name) for name in (*uses, "num_friend_entries")]
    )
    known = _businesses(spark, data_dir).select(F.lit("business").alias("kind"), F.col("business_id").alias("id"))
    known = known.unionByName(reviewers.select(F.lit("member").alias("kind"), F.col("user_id").alias("id")))
    return counts.join(known, ["kind", "id"], "left_anti")


# ------------------------------------------------------------- over the years


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the members who joined in a year, how many write reviews or tips in each later year.

    A cohort has a row for every year from its own to the latest year of any
    review or tip. Activity is reduced to distinct (member, year) pairs before
    it meets the members, so a very active member is a few rows.
    """
    checkpoint_root(spark)
    joined = F.year(try_timestamp_ntz("member_since"))
    members = (
        read_table(spark, data_dir, "reviewers")
        .select("user_id", joined.alias("cohort_year"))
        .groupBy("user_id")
        .agg(F.min("cohort_year").alias("cohort_year"))
        .filter(F.col("cohort_year").isNotNull())
    )
    written = _reviews(spark, data_dir).select("user_id", "date").unionByName(_tips(spark, data_dir).select("user_id", "date"))
    active = written.select("user_id", F.year(try_timestamp_ntz("date")).alias("year")).filter("year IS NOT NULL").distinct()
    # One row per cohort and year; unknown members have no cohort but count for the latest year.
    counts = (
        active.join(members, "user_id", "left")
        .groupBy("cohort_year", "year")
        .agg(F.count(F.lit(1)).alias("num_active"))
        .checkpoint()
    )
    latest = counts.agg(F.max("year")).scalar()
    cohorts = members.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("num_members"))
    years = F.when(F.col("cohort_year") <= latest, F.sequence(F.col("cohort_year"), latest))
    out = cohorts.withColumn("year", F.explode(years)).join(counts, ["cohort_year", "year"], "left")
    active_members = F.coalesce("num_active", F.lit(0))
    return out.select(
        "cohort_year", "year", "num_members", active_members.alias("num_active"),
        (active_members / F.col("num_members")).alias("retention"),
    )


def time_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last time per dated table and calendar year, empty years included.

    Times are ISO dates or ISO dates with a time, also mixed. Missing and
    unreadable ones form one more row per table, without a year.
    """
    columns = {"air_quality": "date", "tips": "date", "reviews": "date", "reviewers": "member_since"}
    times = reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, name).select(F.lit(name).alias("source"), iso_timestamp_ntz(column).alias("_time"))
        for name, column in columns.items()
    ])
    per_year = times.groupBy("source", F.year("_time").alias("year")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.min("_time").alias("first_time"), F.max("_time").alias("last_time")
    )
    covered = with_empty_periods(per_year, "year", F.lit(1), by=["source"])
    return covered.withColumn("num_rows", F.coalesce("num_rows", F.lit(0)).cast("bigint"))

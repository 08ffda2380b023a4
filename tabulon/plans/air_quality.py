"""Air-quality analysis: profile, clean, trim, distribute, correlate, rank, trend.

Every job reads the daily monitor table from ``data_dir``. Most analyses use
the *trimmed* table: rows above the 99th percentile of any pollutant's AQI are
removed, with all four thresholds taken from the untrimmed table in a single
aggregate. Nothing is imputed or de-duplicated unless a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.dates import date_or_error, strict_date, try_date
from tabulon.operators.clean import (
    drop_duplicate_rows,
    duplicate_rows,
    impute_mean,
    impute_mode,
    rows_above_quantile,
    trim_upper_quantile,
)
from tabulon.operators.columns import long_measures, measure_families
from tabulon.operators.distributions import (
    box_outliers,
    box_stats,
    group_mean_interval,
    histogram,
    measure_shares,
    scatter_counts,
    trend_by_period,
)
from tabulon.operators.profile import profile_categoricals, profile_columns
from tabulon.operators.ranking import dense_positions, first_rows, top_per_group
from tabulon.operators.resample import bootstrap_ranking
from tabulon.operators.series import local_spikes, robust_trends
from tabulon.operators.sketches import approx_quantiles
from tabulon.operators.stats import (
    column_means,
    column_quantiles,
    correlation_matrix,
    group_means,
    linear_fit,
    resample_yearly,
    value_counts,
)
from tabulon.plans.common import write_table
from tabulon.session import checkpoint_root
from tabulon.sources.readers import read_table
from tabulon.sources.schemas import (
    AIR_QUALITY,
    AQI_COLUMNS,
    CALENDAR_COLUMNS,
    MEASURE_ORDER,
    PLACE_COLUMNS,
)

TEXT_COLUMNS = ("date", "address", "state", "county", "city")
NUMERIC_COLUMNS = tuple(
    f.name for f in AIR_QUALITY.fields if f.name not in TEXT_COLUMNS
)
MEAN_COLUMNS = tuple(f"{p}_mean" for p in MEASURE_ORDER)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_quality")


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor table without rows above any AQI's 99th percentile."""
    return trim_upper_quantile(raw(spark, data_dir), AQI_COLUMNS, 0.99)


def complete_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed rows with a state, a date and all four AQI values."""
    t = trimmed(spark, data_dir)
    return t.na.drop(subset=["state", "date", *AQI_COLUMNS])


# ---------------------------------------------------------------- profiling


def air_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of each column, with the row count."""
    return profile_columns(raw(spark, data_dir))


def air_quality_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column."""
    return profile_categoricals(raw(spark, data_dir), TEXT_COLUMNS)


def measurement_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table non-null count and mean of every numeric column."""
    return column_means(raw(spark, data_dir), NUMERIC_COLUMNS)


def distinct_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct states, counties and cities, counted as stored names."""
    counts = value_counts(raw(spark, data_dir), PLACE_COLUMNS)
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    return per_col.agg(
        *[
            F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("k"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for c, name in zip(PLACE_COLUMNS, ("num_states", "num_counties", "num_cities"))
        ]
    )


def first_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five reports in a fixed total order, for a quick look."""
    cols = [*TEXT_COLUMNS, *AQI_COLUMNS]
    top = first_rows(raw(spark, data_dir).select(*cols), 5, [F.asc_nulls_first(c) for c in cols])
    return top.select("position", *cols)


# ----------------------------------------------------------------- cleaning


def impute_place_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing state, county and city filled with each column's commonest value."""
    return impute_mode(raw(spark, data_dir), PLACE_COLUMNS)


def impute_calendar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing year, month, day and ozone mean filled with the column mean."""
    return impute_mean(raw(spark, data_dir), [*CALENDAR_COLUMNS, "o3_mean"])


def air_quality_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extra copies of reports that occur more than once."""
    return duplicate_rows(raw(spark, data_dir))


def air_quality_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor table with each whole-row duplicate kept once."""
    return drop_duplicate_rows(raw(spark, data_dir))


def aqi_upper_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th percentile of each AQI over the raw table."""
    return column_quantiles(raw(spark, data_dir), AQI_COLUMNS, 0.99, "_q99")


def approx_aqi_upper_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 99th percentile of each AQI (an actual value, small rank error)."""
    return approx_quantiles(raw(spark, data_dir), AQI_COLUMNS, 0.99, "_q99")


def aqi_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (report, pollutant) with AQI strictly above its 99th percentile."""
    out = rows_above_quantile(
        raw(spark, data_dir), AQI_COLUMNS, TEXT_COLUMNS, 0.99, "pollutant", MEASURE_ORDER
    )
    return out.select("pollutant", "threshold", F.col("value").alias("aqi"), *TEXT_COLUMNS)


def aqi_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports at or below every AQI's 99th percentile (or with that AQI missing)."""
    return trimmed(spark, data_dir)


def parse_measurement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor table with ``date`` typed as DATE; malformed dates fail the job."""
    # The check is a filter, because Spark doesn't compute columns that an action leaves out.
    return raw(spark, data_dir).filter(date_or_error("date")).withColumn("date", try_date("date"))


def clean_measurements_frame(df: DataFrame, dedupe: bool = False) -> DataFrame:
    """The cleaning chain without the write: impute, trim, type the date.

    Places get their modes and calendar parts and ozone mean their means; the
    AQI thresholds are then taken over the filled table. Repeated reports
    stay unless ``dedupe`` is set, in which case one copy of each filled row
    is kept before the thresholds are computed.
    """
    filled = df.transform(impute_mode, PLACE_COLUMNS).transform(
        impute_mean, [*CALENDAR_COLUMNS, "o3_mean"]
    )
    if dedupe:
        filled = drop_duplicate_rows(filled)
    kept = trim_upper_quantile(filled, AQI_COLUMNS, 0.99)
    return kept.withColumn("date", strict_date("date"))


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, trim and type the monitor table, write it, and return the written table."""
    return write_table(spark, clean_measurements_frame(raw(spark, data_dir)), "clean_measurements", data_dir)


def pollutant_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four rows per report: year, date, state and that pollutant's four measures."""
    fields = {
        "mean": "{f}_mean",
        "max_value": "{f}_1st_max_value",
        "max_hour": "{f}_1st_max_hour",
        "aqi": "{f}_aqi",
    }
    longed = measure_families(
        raw(spark, data_dir), ["year", "date", "state"], MEASURE_ORDER, fields, "pollutant"
    )
    return longed.select("pollutant", "year", "date", "state", *fields)


# ------------------------------------------------------------ distributions


def aqi_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of each AQI after trimming."""
    return histogram(trimmed(spark, data_dir), AQI_COLUMNS, 10)


def o3_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of daily mean ozone after trimming."""
    return histogram(trimmed(spark, data_dir), ["o3_mean"], 10).drop("measure")


def aqi_box_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each AQI per year after trimming."""
    return box_stats(trimmed(spark, data_dir), "year", AQI_COLUMNS, 1.5)


def aqi_box_outliers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI values beyond the box-plot whiskers per pollutant and year, with counts."""
    return box_outliers(trimmed(spark, data_dir), "year", AQI_COLUMNS, 1.5)


def state_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily concentration per state and pollutant with a 95% interval."""
    return group_mean_interval(trimmed(spark, data_dir), "state", MEAN_COLUMNS)


def aqi_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between every pair of AQIs over complete trimmed reports."""
    return correlation_matrix(complete_trimmed(spark, data_dir), AQI_COLUMNS)


def co_no2_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (CO AQI, NO2 AQI) points of complete trimmed reports with counts."""
    return scatter_counts(complete_trimmed(spark, data_dir), "co_aqi", "no2_aqi")


def aqi_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pollutant's share of the summed AQI over complete trimmed reports."""
    return measure_shares(complete_trimmed(spark, data_dir), AQI_COLUMNS)


def no2_co_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of NO2 AQI on CO AQI over trimmed reports with both."""
    return linear_fit(trimmed(spark, data_dir), "no2_aqi", "co_aqi")


# ------------------------------------------------------ rankings and trends


def aqi_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max of each AQI per stored year after trimming."""
    return trend_by_period(trimmed(spark, data_dir), "year", AQI_COLUMNS)


def _state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_means(trimmed(spark, data_dir), ["state"], AQI_COLUMNS, "_mean")


def state_aqi_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each AQI per state after trimming."""
    return _state_means(spark, data_dir)


def state_no2_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All states by mean NO2 AQI, highest first, with positions.

    Positions come from the distributed ranking over the per-state means, so
    however many distinct state values the data holds, no single task has
    to order them all.
    """
    means = _state_means(spark, data_dir)
    ranked = dense_positions(
        means, [F.desc_nulls_last("no2_aqi_mean"), F.asc("state")], out="position"
    )
    return ranked.select(F.col("position").cast("int").alias("position"), "state", "no2_aqi_mean")


def top_polluting_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each pollutant, the ``k`` states with the highest mean AQI."""
    means = _state_means(spark, data_dir)
    longed = long_measures(
        means, ["state"], {c: f"{c}_mean" for c in AQI_COLUMNS}, "measure", "mean"
    ).filter(F.col("mean").isNotNull())
    ranked = top_per_group(longed, "measure", [F.desc("mean"), F.asc("state")], k, "rank")
    return ranked.select("measure", "rank", "state", "mean")


def yearly_aqi_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each AQI per calendar year of the date, empty years included."""
    out = resample_yearly(trimmed(spark, data_dir), strict_date("date"), AQI_COLUMNS, "period_end", "_mean")
    return out


def state_year_aqi_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean of each AQI per (state, stored year) after trimming."""
    t = trimmed(spark, data_dir).na.drop(subset=["state", "year"])
    return t.groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in AQI_COLUMNS],
    )


def monthly_aqi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile: row count and mean of each AQI per calendar month."""
    t = trimmed(spark, data_dir).withColumn("month", F.month(strict_date("date")).cast("int"))
    return t.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.avg(c).alias(f"{c}_mean") for c in AQI_COLUMNS],
    )


# ------------------------------------------------- daily index of whole places

# Health categories of a day's AQI, each with the highest value it includes.
AQI_CATEGORIES = {
    "good": 50, "moderate": 100, "sensitive": 150, "unhealthy": 200, "very_unhealthy": 300, "hazardous": float("inf"),
}
EPISODE_AQI = 100


def _daily_aqi(reports: DataFrame, places: list[str]) -> DataFrame:
    """Highest value of each pollutant's AQI per place and ``day``, and of all four as ``aqi``.

    Reports without a place or a readable date and days without any AQI are
    left out. A place has at most one row per calendar day, however many
    reports it has.
    """
    dated = reports.select(*places, try_date("date").alias("day"), *AQI_COLUMNS).na.drop(subset=[*places, "day"])
    daily = dated.groupBy(*places, "day").agg(*[F.max(c).alias(c) for c in AQI_COLUMNS])
    return daily.withColumn("aqi", F.greatest(*AQI_COLUMNS)).filter(F.col("aqi").isNotNull())


def county_annual_air_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and year: days per health category, days led by each pollutant, highest and median AQI.

    All reports count, without trimming. Pollutants that tie for a day each lead it.
    """
    days = _daily_aqi(raw(spark, data_dir), ["state", "county"])
    aqi, above, categories = F.col("aqi"), float("-inf"), []
    for name, highest in AQI_CATEGORIES.items():
        categories.append(F.count_if((aqi > above) & (aqi <= highest)).alias(f"{name}_days"))
        above = highest
    return days.groupBy("state", "county", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("num_days"),
        *categories,
        *[F.count_if(F.col(f"{p}_aqi") == aqi).alias(f"{p}_days") for p in MEASURE_ORDER],
        F.max("aqi").alias("max_aqi"),
        F.median("aqi").alias("median_aqi"),
    )


def state_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of days on which a state's AQI was above 100, with length and peak.

    Days of one run differ from their row number by the same date.
    """
    days = _daily_aqi(raw(spark, data_dir), ["state"]).filter(F.col("aqi") > EPISODE_AQI)
    number = F.row_number().over(Window.partitionBy("state").orderBy("day"))
    runs = days.withColumn("_number", number).withColumn("_run", F.date_sub("day", F.col("_number")))
    return runs.groupBy("state", "_run").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("num_days"),
        F.max("aqi").alias("peak_aqi"),
        F.min_by("day", F.struct(-F.col("aqi"), F.col("day"))).alias("peak_date"),
    ).drop("_run")


def state_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by mean AQI per pollutant, with a bootstrap interval of each mean.

    ``top_ten_share`` says how often a state would be among the ten highest if
    the reports had been drawn anew.
    """
    checkpoint_root(spark)
    rows = trimmed(spark, data_dir).select("state", F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("aqi")) for c in AQI_COLUMNS
    ])))
    ranked = bootstrap_ranking(rows, "measure", "state", "aqi")
    return ranked.select("measure", "state", "n", "mean", "rank", "lo", "hi", F.col("top_share").alias("top_ten_share"))


def county_air_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trend of each pollutant's AQI per county, after trimming, with its direction where significant."""
    reports = trimmed(spark, data_dir).select("state", "county", F.year(try_date("date")).alias("in_year"), *AQI_COLUMNS)
    keys = ["measure", "state", "county"]
    values = long_measures(reports.dropna(subset=["state", "county", "in_year"]), keys[1:] + ["in_year"], {c: c for c in AQI_COLUMNS})
    means = values.where("value IS NOT NULL").groupBy(*keys, "in_year").agg(F.avg("value").alias("mean"))
    trends = robust_trends(means, keys, "in_year", "mean")
    return trends.select(*keys, F.col("n").alias("num_years"), "slope", "trend")


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AQIs far above what the same site measured in the 30 days before and after: faults or local events."""
    reports = raw(spark, data_dir).select("address", try_date("date").alias("on_day"), *AQI_COLUMNS)
    values = long_measures(reports.dropna(subset=["address", "on_day"]), ["address", "on_day"], {c: c for c in AQI_COLUMNS})
    daily = values.where("value IS NOT NULL").groupBy("measure", "address", "on_day").agg(F.max("value").alias("aqi"))
    spikes = local_spikes(daily, ["measure", "address"], "on_day", "aqi")
    return spikes.select("measure", "address", F.col("on_day").alias("day"), "aqi", F.col("median").alias("median_aqi"), "mad")

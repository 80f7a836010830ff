"""Builders for the exploratory report tables. `trips` arguments are cleaned trips with a `fare` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import clock
from farelens.functions.missing import text_or_null
from farelens.functions.numeric import double_literal
from farelens.operators.distributions import (
    with_cumulative_counts,
    compute_distribution,
    mean,
    percentile,
)
from farelens.operators.histograms import histogram
from farelens.quality.cleaning import KEPT, get_cleaning_outcome
from farelens.schema import (
    AIRPORT_ZONES,
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    FARE,
    PICKUP,
    PICKUP_ZONE,
)
from farelens.sources.tables import held_out_months, train_months

# Display names for the payment and rate codes.
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
RATE_NAMES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group Ride",
    99: "Unknown",
}
# Holidays used in the report, by year. Unlike the is_holiday feature, these exclude June 19.
REPORT_HOLIDAYS = {
    2024: (
        "01-01",
        "01-15",
        "02-19",
        "05-27",
        "07-04",
        "09-02",
        "10-14",
        "11-11",
        "11-28",
        "12-25",
    ),
    2025: (
        "01-01",
        "01-20",
        "02-17",
        "05-26",
        "07-04",
        "09-01",
        "10-13",
        "11-11",
        "11-27",
        "12-25",
    ),
}
TAIL_PERCENTILE = 0.995
SHORT_TRIP_MILES = 0.5


def with_fare(trips: DataFrame) -> DataFrame:
    return trips.withColumn("fare", F.expr(FARE))


def _count_and_mean_fare() -> list[Column]:
    return [F.expr("count(*) AS n_trips"), F.expr("avg(fare) AS mean_fare")]


def _totals() -> list[Column]:
    return [F.expr("count(*) AS n"), F.expr("sum(fare) AS fares")]


def _code_to_name(code_col: str, names_by_code: dict[int, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {code} THEN {name!r}" for code, name in names_by_code.items()
    )
    return F.expr(f"CASE {code_col} {when_clauses} ELSE CAST({code_col} AS STRING) END")


def _aggregate_by_labels(
    totals: DataFrame, labels: dict[str, Column], dimension_col: str, label_col: str
) -> DataFrame:
    """Roll up `_totals` aggregates to trip count and mean fare per dimension and label, dropping null labels."""
    return (
        totals.withColumns(labels)
        .unpivot(["n", "fares"], list(labels), dimension_col, label_col)
        .filter(f"{label_col} IS NOT NULL")
        .groupBy(dimension_col, label_col)
        .agg(F.expr("sum(n) AS n_trips"), F.expr("sum(fares) / sum(n) AS mean_fare"))
    )


def dataset_sizes(raw_trips: DataFrame) -> DataFrame:
    """Count each split's rows before and after cleaning."""
    train_counts = train_months(raw_trips).select(
        F.lit("train").alias("split_name"),
        F.expr("count(*) AS n_raw"),
        F.count_if(get_cleaning_outcome() == KEPT).alias("n_clean"),
    )
    test_counts = held_out_months(raw_trips).selectExpr(
        "'test' AS split_name", "count(*) AS n_raw", "count(*) AS n_clean"
    )
    return train_counts.unionByName(test_counts).selectExpr(
        "*", "try_divide(n_clean, n_raw) AS retention"
    )


def fare_by_time(trips: DataFrame) -> DataFrame:
    """Roll up the 168 hour-of-week totals to trip count and mean fare by hour, weekday, day type and overall."""
    hour_of_week_totals = trips.groupBy(F.hour(PICKUP), F.weekday(PICKUP)).agg(
        F.min(PICKUP).alias(PICKUP), *_totals()
    )
    labels = {
        "hour": F.hour(PICKUP).cast("string"),
        "weekday": clock.day_name(PICKUP),
        "day_type": F.when(clock.is_weekend(PICKUP), "Weekend").otherwise("Weekday"),
        "all": F.lit("all"),
    }
    return _aggregate_by_labels(hour_of_week_totals, labels, "breakdown", "label")


def fare_by_pickup_area(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count and mean fare by pickup area, pre-aggregating by zone to avoid join skew."""
    zone_totals = trips.groupBy(F.col(PICKUP_ZONE).alias("locationid")).agg(*_totals())
    labels = {column: text_or_null(column) for column in ("borough", "service_zone")}
    return _aggregate_by_labels(
        zone_totals.join(zones, "locationid"), labels, "area_kind", "area_name"
    )


def fare_and_tip_by_payment(trips: DataFrame) -> DataFrame:
    """Aggregate fares by payment type. Mean tip covers card and cash only, as other types don't record tips."""
    return (
        trips.groupBy("payment_type")
        .agg(
            *_count_and_mean_fare(),
            F.expr("avg(tip_amount) FILTER (WHERE payment_type IN (1, 2)) AS mean_tip"),
        )
        .withColumn("payment_name", _code_to_name("payment_type", PAYMENT_NAMES))
        .select("payment_type", "payment_name", "n_trips", "mean_fare", "mean_tip")
    )


def fare_by_rate_code(trips: DataFrame) -> DataFrame:
    rate_stats = trips.groupBy("ratecodeid").agg(*_count_and_mean_fare())
    return rate_stats.select(
        "ratecodeid",
        _code_to_name("ratecodeid", RATE_NAMES).alias("rate_name"),
        "n_trips",
        "mean_fare",
    )


def fare_by_distance_bucket(trips: DataFrame, max_miles: int = 50) -> DataFrame:
    bucketed_trips = trips.filter(
        f"{DISTANCE} > 0 AND {DISTANCE} < {max_miles}"
    ).selectExpr(f"CAST(floor({DISTANCE}) AS INT) AS bucket_start", "fare")
    return (
        compute_distribution(bucketed_trips, "fare", ["bucket_start"])
        .groupBy("bucket_start")
        .agg(
            F.sum("n").alias("n_trips"),
            mean().alias("mean_fare"),
            percentile(0.5).alias("median_fare"),
        )
        .selectExpr(
            "bucket_start",
            "bucket_start + 0.5D AS bucket_mid",
            "n_trips",
            "mean_fare",
            "median_fare",
        )
    )


def fare_by_ride_condition(trips: DataFrame) -> DataFrame:
    """Compare trips that match each ride condition with those that don't.

    Trips are aggregated once across all four flags, before the unpivot multiplies the row count.
    """
    holidays_sql = ", ".join(
        f"DATE '{year}-{day}'" for year, days in REPORT_HOLIDAYS.items() for day in days
    )
    conditions = {
        "overnight": clock.in_night_tariff(PICKUP),
        "weekday_rush": clock.in_peak_tariff(PICKUP),
        "holiday": F.expr(f"CAST({PICKUP} AS DATE) IN ({holidays_sql})"),
        "airport": F.expr(
            f"{PICKUP_ZONE} IN {AIRPORT_ZONES} OR {DROPOFF_ZONE} IN {AIRPORT_ZONES}"
        ),
    }
    group_keys = ["ride_condition", "applies"]
    fare_counts = (
        trips.withColumns(conditions)
        .groupBy(*conditions, F.col("fare").alias("value"))
        .agg(F.expr("count(*) AS n"), F.sum(DISTANCE).alias("miles"))
        .unpivot(["value", "n", "miles"], list(conditions), *group_keys)
    )
    return (
        with_cumulative_counts(fare_counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) AS n_trips"),
            mean().alias("mean_fare"),
            percentile(0.5).alias("median_fare"),
            F.expr("sum(miles) / sum(n) AS mean_distance"),
        )
        .withColumn(
            "trip_share",
            F.expr("n_trips / sum(n_trips) OVER (PARTITION BY ride_condition)"),
        )
        .select(
            *group_keys,
            "n_trips",
            "trip_share",
            "mean_fare",
            "median_fare",
            "mean_distance",
        )
    )


def _hourly_mean(trips: DataFrame, ratio: Column, below: float, name: str) -> DataFrame:
    """Average a per-trip ratio by pickup hour, excluding very short trips and implausibly high ratios."""
    return (
        trips.filter(F.col(DISTANCE) > SHORT_TRIP_MILES)
        .select(F.hour(PICKUP).alias("pickup_hour"), ratio.alias("value"))
        .filter(F.col("value") < below)
        .groupBy("pickup_hour")
        .agg(F.expr("count(*) AS n_trips"), F.avg("value").alias(name))
    )


def speed_by_hour(trips: DataFrame) -> DataFrame:
    duration_minutes = clock.minutes_between(PICKUP, DROPOFF)
    speed_mph = F.when(duration_minutes > 2, F.col(DISTANCE) / (duration_minutes / 60))
    return _hourly_mean(trips, speed_mph, below=80, name="mean_speed_mph")


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    return _hourly_mean(
        trips, F.try_divide("fare", DISTANCE), below=20, name="mean_fare_per_mile"
    )


def _fare_histogram(
    trips: DataFrame, bins: int, percentiles: dict[str, float]
) -> DataFrame:
    """Compute a histogram of all fares, adding each of `percentiles` as a constant column."""
    fare_distribution = compute_distribution(trips, "fare")
    min_fare, max_fare, *percentile_values = fare_distribution.agg(
        F.min("value"), F.max("value"), *map(percentile, percentiles.values())
    ).first()
    histogram_df = histogram(fare_distribution, bins, span=(min_fare, max_fare)).drop(
        "bin_width"
    )
    return histogram_df.withColumns(
        {
            name: double_literal(value)
            for name, value in zip(percentiles, percentile_values)
        }
    )


def fare_histogram(trips: DataFrame, bins: int = 50) -> DataFrame:
    """Compute the fare histogram. `display_limit` is a suggested chart axis limit and filters no trips."""
    return _fare_histogram(trips, bins, {"display_limit": TAIL_PERCENTILE})


def short_trip_fares(trips: DataFrame, bins: int = 40) -> DataFrame:
    short_trips = trips.filter(f"{DISTANCE} > 0 AND {DISTANCE} <= {SHORT_TRIP_MILES}D")
    return _fare_histogram(
        short_trips, bins, {"p5_fare": 0.05, "median_fare": 0.5}
    ).drop("density")


def trimmed_distances(trips: DataFrame) -> tuple[DataFrame, float | None]:
    """Return distance value counts up to `TAIL_PERCENTILE`, and the distance at that percentile."""
    distance_distribution = compute_distribution(trips, DISTANCE)
    (distance_limit,) = distance_distribution.agg(percentile(TAIL_PERCENTILE)).first()
    return (
        distance_distribution.select("value", "n").filter(
            F.col("value") <= double_literal(distance_limit)
        ),
        distance_limit,
    )


def trimmed_distance_histogram(trips: DataFrame, bins: int = 50) -> DataFrame:
    distance_counts, distance_limit = trimmed_distances(trips)
    return (
        histogram(distance_counts, bins)
        .drop("bin_width")
        .withColumn("distance_limit", double_literal(distance_limit))
    )

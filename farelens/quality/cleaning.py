"""Trip cleaning: strict filtering for training, minimal filtering for monitoring and no filtering for serving."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.missing import nan_to_null
from farelens.schema import (
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_ZONE,
    ROW_ID,
    TRIP_COLUMNS,
)
from farelens.sources.tables import held_out_months, train_months, filter_drift_month

RETAINED_COLUMNS = (
    PICKUP,
    DROPOFF,
    DISTANCE,
    PICKUP_ZONE,
    DROPOFF_ZONE,
    "ratecodeid",
    "payment_type",
    "fare_amount",
    "total_amount",
    "tip_amount",
)
CRITICAL_COLUMNS = (
    PICKUP,
    DROPOFF,
    DISTANCE,
    PICKUP_ZONE,
    DROPOFF_ZONE,
    "total_amount",
    "tip_amount",
)
# Defaults for missing values in optional columns.
DEFAULTS = {"ratecodeid": 1, "store_and_fwd_flag": "N", "airport_fee": 0.0}
# Last day (inclusive) of the drift month used for model adaptation; later days are used for evaluation.
LAST_ADAPT_DAY = 21
KEPT = "kept"


def _all_not_null_sql(columns: Iterable[str]) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL"
        + (f" AND NOT isnan({name})" if TRIP_COLUMNS[name] == "double" else "")
        for name in columns
    )


# Validation rules for training trips. Order matters: a rejected row is attributed to the first rule it fails.
# The predicates reference source columns directly, so Spark pushes them down to the Parquet scan.
TRAINING_RULES = {
    "critical_nulls": _all_not_null_sql(CRITICAL_COLUMNS),
    "date_floor": f"{PICKUP} >= TIMESTAMP_NTZ '2023-12-01 00:00:00'",
    "remaining_nulls": _all_not_null_sql(("payment_type", "fare_amount")),
    "temporal": f"{DROPOFF} >= {PICKUP}",
    "spatial": f"{DISTANCE} >= 0",
    "monetary": "total_amount > 0 AND total_amount < 500 AND fare_amount >= 3 AND fare_amount < 500",
}
_RULE_BEFORE_FILLING = "date_floor"


def clean_for_serving(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the retained columns plus `keep` and fill defaults. Every trip needs a prediction, so none is dropped."""
    selected_df = nan_to_null(trips.select(ROW_ID, *keep, *RETAINED_COLUMNS))
    return selected_df.fillna(
        {name: value for name, value in DEFAULTS.items() if name in selected_df.columns}
    )


def clean_for_training(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop trips that fail any training rule, then apply `clean_for_serving`."""
    return clean_for_serving(trips.filter(" AND ".join(TRAINING_RULES.values())), keep)


def clean_for_monitoring(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop only trips missing a value that has no default. Refunds and outliers are kept so they can be monitored."""
    return clean_for_serving(
        trips.filter(
            _all_not_null_sql(name for name in TRIP_COLUMNS if name not in DEFAULTS)
        ),
        keep,
    )


def clean_train(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the cleaned training split."""
    return clean_for_training(train_months(trips), keep)


def clean_test(trips: DataFrame) -> DataFrame:
    """Return the cleaned test split."""
    return clean_for_serving(held_out_months(trips))


def drift_slices(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the drift month and split it by pickup day into adaptation and evaluation slices."""
    cleaned_df = clean_for_training(filter_drift_month(trips))
    return cleaned_df.filter(f"day({PICKUP}) <= {LAST_ADAPT_DAY}"), cleaned_df.filter(
        f"day({PICKUP}) > {LAST_ADAPT_DAY}"
    )


def get_cleaning_outcome() -> Column:
    """Return a column with the name of the first training rule a raw trip fails, or KEPT if it passes all of them."""
    cases = " ".join(
        f"WHEN NOT ({rule}) THEN '{name}'" for name, rule in TRAINING_RULES.items()
    )
    return F.expr(f"CASE {cases} ELSE '{KEPT}' END")


def build_cleaning_waterfall(trips: DataFrame) -> DataFrame:
    """Count the input, dropped, filled and output rows of each training cleaning step in a single pass."""
    missing_flags = [
        F.expr(f"NOT ({_all_not_null_sql([name])}) AS lacks_{name}")
        for name in DEFAULTS
    ]
    outcome_counts_df = trips.groupBy(
        get_cleaning_outcome().alias("outcome"), *missing_flags
    ).count()

    def count_if_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, count, 0)), 0)"

    steps, remaining_filter = [], "true"
    for rule in TRAINING_RULES:
        steps.append(
            (
                rule,
                count_if_sql(remaining_filter),
                count_if_sql(f"outcome = '{rule}'"),
                "0L",
            )
        )
        remaining_filter += f" AND outcome != '{rule}'"
        if rule == _RULE_BEFORE_FILLING:
            for name in DEFAULTS:
                steps.append(
                    (
                        f"fill_{name}",
                        count_if_sql(remaining_filter),
                        "0L",
                        count_if_sql(f"{remaining_filter} AND lacks_{name}"),
                    )
                )
    step_structs = ", ".join(
        f"""struct({step_no} AS step_no, '{name}' AS step_name, {rows_in} AS rows_in,
                   {rows_dropped} AS rows_dropped, {rows_filled} AS rows_filled)"""
        for step_no, (name, rows_in, rows_dropped, rows_filled) in enumerate(steps, 1)
    )
    step_counts_df = outcome_counts_df.selectExpr(
        f"array({step_structs}) AS steps"
    ).selectExpr("inline(steps)")
    return step_counts_df.selectExpr("*", "rows_in - rows_dropped AS rows_out")


def summarise_month_coverage(trips: DataFrame) -> DataFrame:
    """Return one row with the counts of trips and distinct month numbers, and the first and last pickup month."""
    monthly_counts_df = trips.groupBy(F.trunc(PICKUP, "month").alias("month")).count()
    month_template = "date_format(CAST({}(month) AS TIMESTAMP_NTZ), 'yyyy-MM')"
    return monthly_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        "count(DISTINCT month(month)) AS n_month_numbers",
        f"{month_template.format('min')} AS first_month",
        f"{month_template.format('max')} AS last_month",
    )

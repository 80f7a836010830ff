"""Baseline and engineered feature sets, with helpers to read and write their tables and scalers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelens import layout
from farelens.features.geography import (
    INDICATORS,
    add_area_indicators,
    area_step,
    coordinates_step,
)
from farelens.features.steps import Step, add_calendar, add_target, apply_steps
from farelens.features.tariff import CHARGES, ESTIMATE, add_tariff
from farelens.functions.codegen import end_compiled_stage
from farelens.operators.scaling import Scaler
from farelens.schema import DISTANCE, DROPOFF_ZONE, PICKUP_ZONE, ROW_ID, TARGET
from farelens.session import run_concurrently
from farelens.sources.zones import ZoneTables
from farelens.workspace import Workspace

BASELINE_FEATURES = (DISTANCE, PICKUP_ZONE, DROPOFF_ZONE, "pickup_hour", "day_of_week")
ENGINEERED_FEATURES = (
    *BASELINE_FEATURES,
    "is_weekend",
    "is_holiday",
    "haversine_distance",
    "is_rush_hour",
    "time_of_day_bucket",
    *CHARGES,
    ESTIMATE,
    *INDICATORS,
    "pickup_hour_sin",
    "pickup_hour_cos",
)
UNSCALED_FEATURES = {
    PICKUP_ZONE,
    DROPOFF_ZONE,
    "is_rush_hour",
    "est_improvement_surcharge",
    "est_mta_tax",
    *INDICATORS,
}


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns and the ordered steps that derive them from a cleaned trip."""

    name: str
    features: tuple[str, ...]
    steps: tuple[Step, ...]

    def derive(self, trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Compute the unscaled features and target. Post-trip columns are dropped unless listed in `keep`."""
        return apply_steps(trips, (*self.steps, add_target)).selectExpr(
            ROW_ID, *keep, *self.features, TARGET
        )


def baseline_set() -> FeatureSet:
    return FeatureSet(layout.BASELINE, BASELINE_FEATURES, (add_calendar,))


def engineered_set(zone_tables: ZoneTables) -> FeatureSet:
    spark = zone_tables.zones.sparkSession
    lookup_steps = run_concurrently(
        spark,
        [lambda: coordinates_step(zone_tables), lambda: area_step(zone_tables.zones)],
    )
    steps = (
        *lookup_steps,
        add_calendar,
        end_compiled_stage,
        add_tariff,
        add_area_indicators,
    )
    return FeatureSet(layout.ENGINEERED, ENGINEERED_FEATURES, steps)


def filter_trainable(rows: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a positive target."""
    return rows.filter(f"{TARGET} > 0")


def filter_scorable(rows: DataFrame) -> DataFrame:
    """Return the rows usable for evaluation: those with no nulls in the target or required feature inputs."""
    required_columns = (*BASELINE_FEATURES, "haversine_distance", TARGET)
    return rows.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in required_columns if name in rows.columns
        )
    )


def fit_scaler(rows: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler on `features`, excluding ids, constants, the rush-hour flag and area indicators."""
    return Scaler.fit(
        rows, [name for name in features if name not in UNSCALED_FEATURES]
    )


def load_scaler(workspace: Workspace, feature_set: str = layout.ENGINEERED) -> Scaler:
    return Scaler.load(workspace, layout.scaler_file(feature_set))


def fit_and_save_scaler(
    workspace: Workspace, feature_set: FeatureSet, clean_train: DataFrame
) -> Scaler:
    scaler = fit_scaler(
        filter_trainable(feature_set.derive(clean_train)), feature_set.features
    )
    scaler.save(workspace, layout.scaler_file(feature_set.name))
    return scaler


def stored_or_fitted_scaler(
    workspace: Workspace, location: str, train_rows: DataFrame
) -> Scaler:
    """Load the engineered scaler at `location`, first fitting it on unscaled `train_rows` if missing or stale."""
    if not Scaler.is_current(workspace, location):
        fit_scaler(train_rows, ENGINEERED_FEATURES).save(workspace, location)
    return Scaler.load(workspace, location)


def _repartition_if_small(trips: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before adding many columns. Large scans skip the shuffle."""
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    return (
        trips.repartition(parallelism, ROW_ID)
        if trips.rdd.getNumPartitions() <= parallelism
        else trips
    )


def _table_scaler_file(feature_set: str, split: str) -> str:
    return f"{layout.feature_table(feature_set, split)}/_scaler.json"


def load_table_scaler(
    workspace: Workspace, split: str, feature_set: str = layout.ENGINEERED
) -> Scaler:
    """Load the scaler a feature table was written with, even if a newer one has been fitted since."""
    return Scaler.load(workspace, _table_scaler_file(feature_set, split))


def has_current_features(workspace: Workspace, split: str, feature_set: str) -> bool:
    """Check whether a feature table was built from this run's data, with a scaler fitted on the same data."""
    return (
        Scaler.is_current(workspace, layout.scaler_file(feature_set))
        and Scaler.is_current(workspace, _table_scaler_file(feature_set, split))
        and load_table_scaler(workspace, split, feature_set)
        == load_scaler(workspace, feature_set)
    )


def _write_scaled_features(
    workspace: Workspace, feature_set: str, split: str, unscaled_df: DataFrame
) -> DataFrame:
    scaler = load_scaler(workspace, feature_set)
    written_df = workspace.write(
        layout.feature_table(feature_set, split), scaler.transform(unscaled_df)
    )
    scaler.save(workspace, _table_scaler_file(feature_set, split))
    return written_df


def store_train_features(
    workspace: Workspace, feature_set: FeatureSet, clean_train: DataFrame
) -> DataFrame:
    """Write features for training rows with a positive target, scaled with the saved scaler."""
    trainable_df = filter_trainable(
        feature_set.derive(_repartition_if_small(clean_train))
    )
    return _write_scaled_features(workspace, feature_set.name, "train", trainable_df)


def store_test_features(
    workspace: Workspace, feature_set: FeatureSet, clean_test: DataFrame
) -> DataFrame:
    """Write features for all test rows, scaled with the saved training scaler to avoid data leakage."""
    return _write_scaled_features(
        workspace,
        feature_set.name,
        "test",
        feature_set.derive(_repartition_if_small(clean_test)),
    )


def write_features(
    workspace: Workspace,
    feature_set: FeatureSet,
    clean_train: DataFrame,
    clean_test: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Fit and save the scaler, then write and return the train and test feature tables."""
    fit_and_save_scaler(workspace, feature_set, clean_train)
    write_tasks = [
        lambda: store_train_features(workspace, feature_set, clean_train),
        lambda: store_test_features(workspace, feature_set, clean_test),
    ]
    return tuple(run_concurrently(workspace.spark, write_tasks))


def read_features(
    workspace: Workspace,
    split: str,
    feature_set: str = layout.ENGINEERED,
    under: Scaler | None = None,
) -> DataFrame:
    """Read a feature table, optionally rescaling it to match the model scaler passed as `under`."""
    features_df = workspace.read(layout.feature_table(feature_set, split))
    return (
        features_df
        if under is None
        else under.take_over(
            features_df, load_table_scaler(workspace, split, feature_set)
        )
    )

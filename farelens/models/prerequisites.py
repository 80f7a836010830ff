"""Build the inputs missing from a workspace so that any job can run standalone.

Tables derived from different trip data, a different split or a sample are rebuilt. Saved models are never overwritten.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farelens import layout
from farelens.features import sets
from farelens.models.specs import CANDIDATES, DEFAULT_FAMILY
from farelens.models.store import (
    DEFAULT_MODEL,
    Predictor,
    has_model,
    save_trained,
    resolve_served_model,
)
from farelens.models.trainer import Trainer
from farelens.operators.scaling import Scaler
from farelens.quality.cleaning import clean_test, clean_train
from farelens.session import run_concurrently
from farelens.sources.tables import read_table
from farelens.sources.zones import ZoneTables
from farelens.workspace import Workspace

_BUILDERS = {
    "train": (clean_train, sets.store_train_features),
    "test": (clean_test, sets.store_test_features),
}


def ensure_zone_lookup(workspace: Workspace, data_dir: str) -> None:
    if not workspace.has(
        layout.ZONE_LOOKUP, layout.ZONE_POINTS, layout.BOROUGH_CENTROIDS
    ):
        ZoneTables.read(workspace.spark, data_dir).save(workspace)


def ensure_cleaned_trips(workspace: Workspace, data_dir: str) -> None:
    trips_df = read_table(workspace.spark, data_dir, "trips")
    builders = {
        layout.CLEAN_TRAIN: partial(clean_train, trips_df),
        layout.CLEAN_TEST: partial(clean_test, trips_df),
    }
    workspace.write_all(
        {
            name: build
            for name, build in builders.items()
            if not workspace.is_current(name)
        }
    )


def ensure_features(
    workspace: Workspace,
    data_dir: str,
    splits: Sequence[str] = ("train", "test"),
    name: str = layout.ENGINEERED,
) -> list[DataFrame]:
    """Return the feature table for each split, building any that are missing or stale."""
    spark = workspace.spark
    if builders := [
        _BUILDERS[split]
        for split in splits
        if not sets.has_current_features(workspace, split, name)
    ]:
        trips_df = read_table(spark, data_dir, "trips")
        is_baseline = name == layout.BASELINE
        feature_set = (
            sets.baseline_set()
            if is_baseline
            else sets.engineered_set(ZoneTables.read(spark, data_dir))
        )
        if not Scaler.is_current(workspace, layout.scaler_file(name)):
            sets.fit_and_save_scaler(workspace, feature_set, clean_train(trips_df))
        run_concurrently(
            spark,
            [
                partial(store, workspace, feature_set, clean(trips_df))
                for clean, store in builders
            ],
        )
    return [sets.read_features(workspace, split, name) for split in splits]


def ensure_default_model(workspace: Workspace, data_dir: str) -> Predictor:
    """Return the gradient boosting candidate with its scaler, training and saving it if missing."""
    if has_model(workspace, DEFAULT_MODEL):
        return Predictor.load(workspace, DEFAULT_MODEL)
    (train_df,) = ensure_features(workspace, data_dir, ["train"])
    model = Trainer(train_df, sets.ENGINEERED_FEATURES).fit(CANDIDATES[DEFAULT_FAMILY])
    save_trained(workspace, DEFAULT_MODEL, model)
    return Predictor(model, sets.load_table_scaler(workspace, "train"))


def ensure_champion(workspace: Workspace, data_dir: str) -> Predictor:
    """Return the served model with its scaler: the tuned model if available, otherwise the default candidate."""
    if resolve_served_model(workspace) != DEFAULT_MODEL:
        return Predictor.served(workspace)
    return ensure_default_model(workspace, data_dir)

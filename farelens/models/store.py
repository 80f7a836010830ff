"""Save and load models, and resolve which one to serve."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelens import layout
from farelens.features.sets import load_table_scaler
from farelens.functions.codegen import end_compiled_stage
from farelens.models.base import FareModel
from farelens.models.linear import LinearModel
from farelens.models.network import NetworkModel
from farelens.models.specs import (
    DEFAULT_FAMILY,
    LINEAR_FAMILIES,
    NETWORK_FAMILY,
    TREE_FAMILIES,
    ModelSpec,
)
from farelens.models.trees import ForestModel, PenalisedModel, TreeModel
from farelens.operators.scaling import Scaler
from farelens.sources.tables import get_drift_month
from farelens.workspace import MissingInputError, StaleInputError, Workspace

TUNED_PREFIX = "tuned_"
DEFAULT_MODEL = f"{layout.CANDIDATE_MODELS}/{DEFAULT_FAMILY}"
NO_SCALING = Scaler(0, {}, {})

_METADATA_FILE = "model.json"
_MODEL_CLASSES = {
    **dict.fromkeys(LINEAR_FAMILIES, LinearModel),
    **dict.fromkeys(TREE_FAMILIES, TreeModel),
    "random_forest": ForestModel,
    NETWORK_FAMILY: NetworkModel,
}


def save_model(
    workspace: Workspace,
    location: str,
    model: FareModel,
    scaler: Scaler = NO_SCALING,
    lineage: dict | None = None,
) -> None:
    """Save a model to a directory, along with its feature scaler and the `lineage` of its training data.

    The metadata is cleared first and written last, so a partially saved model or mismatched scaler is never loaded.
    """
    metadata_path = f"{location}/{_METADATA_FILE}"
    workspace.write_json(metadata_path, {})
    scaler.save(workspace, Predictor.scaler_file(location))
    metadata = {
        "id": uuid.uuid4().hex,
        "origin": lineage or workspace.origin,
        "config": model.spec.config,
    }
    parameters = model.export(workspace.path(location))
    workspace.write_json(
        metadata_path, metadata | {"features": model.features, "parameters": parameters}
    )


def save_trained(
    workspace: Workspace,
    location: str,
    model: FareModel,
    feature_set: str = layout.ENGINEERED,
) -> None:
    """Save a model that was fitted on the workspace's stored training table."""
    lineage = workspace.origin_of(layout.feature_table(feature_set, "train"))
    save_model(
        workspace,
        location,
        model,
        load_table_scaler(workspace, "train", feature_set),
        lineage,
    )


def has_model(workspace: Workspace, location: str) -> bool:
    return bool(workspace.read_json(f"{location}/{_METADATA_FILE}"))


def _read_metadata(workspace: Workspace, location: str) -> dict:
    metadata = workspace.read_json(f"{location}/{_METADATA_FILE}")
    if not metadata:
        raise MissingInputError(f"No saved model at {workspace.path(location)}")
    return metadata


def get_model_id(workspace: Workspace, location: str) -> str:
    """Return the saved model's unique ID, which changes whenever the model is overwritten."""
    return _read_metadata(workspace, location)["id"]


def require_unseen_months(workspace: Workspace, location: str) -> None:
    """Raise StaleInputError if the split has changed so that evaluation months overlap the model's training data."""
    drift_month = get_drift_month(workspace.spark)
    if (
        training_cutoff := _read_metadata(workspace, location)["origin"].get(
            "drift_month", drift_month
        )
    ) > drift_month:
        raise StaleInputError(
            f"{workspace.path(location)} learned from the months before {training_cutoff}; refit it"
        )


def load_model(workspace: Workspace, location: str) -> FareModel:
    metadata = _read_metadata(workspace, location)
    spec = ModelSpec.from_config(metadata["config"])
    features = tuple(metadata["features"])
    model_class = (
        PenalisedModel if spec.penalises_leaves else _MODEL_CLASSES[spec.family]
    )
    return model_class.restore(
        spec, features, metadata["parameters"], workspace.path(location)
    )


def list_saved_models(workspace: Workspace, *directories: str) -> dict[str, str]:
    """Return a name-to-location mapping of all fully saved models in the given directories."""
    return {
        name: f"{directory}/{name}"
        for directory in directories
        for name in workspace.files.children(workspace.path(directory))
        if has_model(workspace, f"{directory}/{name}")
    }


def resolve_served_model(workspace: Workspace) -> str:
    """Return the location of the best config's tuned model, falling back to the first tuned model, then the default."""
    tuned_models = list_saved_models(workspace, layout.TUNED_MODELS)
    family = (workspace.read_json(layout.BEST_CONFIG) or {}).get("model_type")
    return tuned_models.get(f"{TUNED_PREFIX}{family}") or min(
        tuned_models.values(), default=DEFAULT_MODEL
    )


@dataclass(frozen=True)
class Predictor:
    """A model bundled with its feature scaler."""

    model: FareModel
    scaler: Scaler

    @classmethod
    def served(cls, workspace: Workspace) -> "Predictor":
        return cls.load(workspace, resolve_served_model(workspace))

    @classmethod
    def load(cls, workspace: Workspace, location: str) -> "Predictor":
        return cls(
            load_model(workspace, location),
            Scaler.load(workspace, cls.scaler_file(location)),
        )

    @staticmethod
    def scaler_file(location: str) -> str:
        return f"{location}/scaler.json"

    def save(self, workspace: Workspace, location: str) -> None:
        save_model(workspace, location, self.model, self.scaler)

    def predict(
        self, unscaled_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        """Add a predicted fare column to a DataFrame of unscaled features, leaving the input columns unchanged."""
        scaled_df = self.scaler.transform(
            unscaled_df.selectExpr("struct(*) AS _unscaled", *self.model.features)
        )
        return self.model.predict(end_compiled_stage(scaled_df), output_col).select(
            "_unscaled.*", output_col
        )

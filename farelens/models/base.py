"""Base interface for fitted fare models, and helpers to score several models in one pass."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.codegen import end_compiled_stage
from farelens.functions.errors import absolute_error, error_metrics
from farelens.functions.numeric import uniform_draw
from farelens.models.specs import SEED, ModelSpec
from farelens.schema import ROW_ID, TARGET

VALIDATION_FRACTION = 0.1


@dataclass(frozen=True)
class Scores:
    """Error metrics for a model on a dataset. A metric is None if there are no values to average."""

    n_trips: int = 0
    rmse: float | None = None
    mae: float | None = None
    mape: float | None = None

    @property
    def metrics(self) -> dict[str, float | None]:
        return {"mae": self.mae, "rmse": self.rmse, "mape": self.mape}


@dataclass(frozen=True, eq=False)
class FareModel(ABC):
    spec: ModelSpec
    features: tuple[str, ...]

    @abstractmethod
    def predict(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        """Add a predicted fare column to rows of scaled features. The prediction is null if any feature is null."""

    @abstractmethod
    def importances(self) -> dict[str, float] | None:
        """Return the built-in feature importances (0 for unused features), or None if the model family has none."""

    @abstractmethod
    def export(self, folder: str) -> dict:
        """Return the JSON-serializable learned parameters, and write any other artifacts under `folder`."""

    @classmethod
    @abstractmethod
    def restore(
        cls, spec: ModelSpec, features: tuple[str, ...], parameters: dict, folder: str
    ) -> "FareModel":
        """Rebuild a model from the output of `export`."""

    def score(self, rows: DataFrame) -> Scores:
        return score_models([self], rows)[0]


def is_validation_row(rows: DataFrame) -> Column:
    """Return a boolean column that flags the training rows held out as the validation set for `early_stopping`."""
    is_validation = (
        uniform_draw(SEED, ROW_ID, purpose="early stopping") < VALIDATION_FRACTION
    )
    if rows.filter(is_validation).isEmpty() or rows.filter(~is_validation).isEmpty():
        raise ValueError("There are too few rows to hold some back for early stopping")
    return is_validation


def score_models(models: Sequence[FareModel], rows: DataFrame) -> list[Scores]:
    """Compute every model's error metrics against the target in a single pass over the rows."""
    metrics = []
    for i, model in enumerate(models):
        rows = model.predict(rows, "_predicted").withColumn(
            f"_error_{i}", absolute_error(TARGET, "_predicted")
        )
        rows = end_compiled_stage(rows.drop("_predicted"))
        metrics.append(F.struct(*error_metrics(TARGET, f"_error_{i}")))
    return [Scores(**scores.asDict()) for scores in rows.agg(*metrics).first()]


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Rename the target column to `actual` and add an `abs_error` column."""
    return predictions_df.withColumnRenamed(TARGET, "actual").withColumn(
        "abs_error", absolute_error()
    )

"""Batch scoring of recorded trips with the served model, and prediction logging."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens import layout
from farelens.evaluation.prediction_log import CHAMPION
from farelens.features.sets import engineered_set, filter_scorable
from farelens.models.prerequisites import ensure_champion, ensure_zone_lookup
from farelens.models.store import get_model_id, resolve_served_model
from farelens.quality.cleaning import clean_for_serving
from farelens.schema import ROW_ID, TABLES, TARGET, to_ddl
from farelens.sources.tables import table_path
from farelens.sources.zones import ZoneTables
from farelens.workspace import Workspace

PREDICTION_LOG = table_path(layout.DATA, "predictions")

# The extra `model_id` column is not visible to jobs that read the log as their `predictions` table.
_LOG_SCHEMA = to_ddl(TABLES["predictions"] | {"model_id": "string"})


class TripScorer:
    """Scores trips with the served model, its scaler and the zone lookup. Missing assets are built from `data_dir`."""

    def __init__(self, workspace: Workspace, data_dir: str):
        ensure_zone_lookup(workspace, data_dir)
        self._workspace = workspace
        self._predictor = ensure_champion(workspace, data_dir)
        self._features = engineered_set(ZoneTables.load(workspace))
        self._model_id = get_model_id(workspace, resolve_served_model(workspace))

    def predict(self, cleaned_df: DataFrame, *keep: str) -> DataFrame:
        """Return the `predicted` and nullable `actual` fare for each trip with no missing features."""
        features_df = self._features.derive(cleaned_df, keep).withColumnRenamed(
            TARGET, "actual"
        )
        return self._predictor.predict(filter_scorable(features_df)).select(
            ROW_ID, *keep, "actual", "predicted"
        )

    def logged(self) -> DataFrame:
        """Return the prediction log entries for this model ID."""
        return self._workspace.read_or_empty(PREDICTION_LOG, _LOG_SCHEMA).filter(
            F.col("model_id") == self._model_id
        )

    def extend_log(self, trips: DataFrame) -> None:
        """Append predictions to the log for the raw trips this model has not scored yet.

        Trips are anti-joined against the log itself, so retrying after a failure adds no duplicates.
        """
        unscored_df = clean_for_serving(trips).join(
            self.logged().select(ROW_ID), ROW_ID, "left_anti"
        )
        predictions_df = self.predict(unscored_df).selectExpr(
            ROW_ID,
            f"'{CHAMPION}' AS model_name",
            "predicted",
            f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}' AS scored_at",
            f"'{self._model_id}' AS model_id",
        )
        predictions_df.write.mode("append").parquet(
            self._workspace.path(PREDICTION_LOG)
        )

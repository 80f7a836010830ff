"""Incrementally update each model's monthly error metrics from trips and predictions that arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.evaluation.prediction_log import latest_predictions, with_actual
from farelens.operators.stacking import union_all
from farelens.schema import FILE_MONTH, ROW_ID, TABLES, to_ddl
from farelens.scratch import cached
from farelens.session import run_concurrently
from farelens.streaming.runtime import StreamJob
from farelens.streaming.tables import RangePartitionedStore, VersionedTable

ERRORS_TABLE = "errors"
ERRORS_SCHEMA = (
    f"model_name string, {FILE_MONTH} string, n_trips bigint, mae double, rmse double"
)

_KEYS = ["model_name", FILE_MONTH]
_ACTUALS_SCHEMA = f"{ROW_ID} bigint, {FILE_MONTH} string, actual double"
_ERROR_TOTALS_SCHEMA = f"model_name string, {FILE_MONTH} string, size bigint, n bigint, errors double, squares double"


def _compute_error_deltas(actuals: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the deltas caused by `is_new` rows: +1 adds a match's current error, -1 retracts the superseded one."""
    prediction_versions = predictions.groupBy(ROW_ID, "model_name").agg(
        F.expr("max(struct(scored_at, predicted)).predicted AS now"),
        F.expr(
            "max(IF(is_new, NULL, struct(scored_at, predicted))).predicted AS before"
        ),
    )
    return (
        prediction_versions.join(actuals, ROW_ID)
        .selectExpr(*_KEYS, "actual", "now", "IF(is_new, NULL, before) AS booked")
        .filter("now IS DISTINCT FROM booked")
        .selectExpr(
            *_KEYS,
            "stack(2, 1, abs(actual - now), -1, abs(actual - booked)) AS (n, error)",
        )
        .filter("error IS NOT NULL")
        .selectExpr(
            *_KEYS,
            "floor(log2(error)) AS size",
            "n",
            "n * error AS errors",
            "n * error * error AS squares",
        )
    )


def _compute_error_metrics(error_totals: DataFrame) -> DataFrame:
    return error_totals.groupBy(*_KEYS).agg(
        F.expr("sum(n) AS n_trips"),
        F.expr("sum(errors) / sum(n) AS mae"),
        F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
    )


class IncrementalErrorAggregator:
    """Maintains running error totals for matched predictions, retracting errors superseded by newer predictions.

    Each batch reads only the history partitions that contain its trips. Totals are bucketed by the error's power of
    two, so retracting an extreme outlier cannot destroy the floating-point precision of typical errors.
    """

    def __init__(self, job: StreamJob):
        workspace = job.workspace
        self._actuals = RangePartitionedStore(
            workspace, job.location("actuals"), _ACTUALS_SCHEMA, ROW_ID
        )
        self._predictions = RangePartitionedStore(
            workspace,
            job.location("predictions"),
            to_ddl(TABLES["predictions"]),
            ROW_ID,
        )
        self._balances = VersionedTable(
            workspace, job.location("balances"), _ERROR_TOTALS_SCHEMA
        )
        self.errors = VersionedTable(
            workspace, job.location(ERRORS_TABLE), ERRORS_SCHEMA
        )

    @staticmethod
    def events(trips: DataFrame, predictions: DataFrame) -> DataFrame:
        """Union the trip and prediction streams. Rows with a null `model_name` are trips."""
        return union_all(
            [with_actual(trips).select(ROW_ID, FILE_MONTH, "actual"), predictions]
        )

    def book(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `events` and publish the error table."""
        trips = events.filter("model_name IS NULL").select(ROW_ID, FILE_MONTH, "actual")
        with cached(trips) as actuals, cached(
            latest_predictions(events)
        ) as predictions:
            tasks = [
                partial(self._actuals.add, batch_id, actuals),
                partial(self._predictions.add, batch_id, predictions),
                partial(self._settle, batch_id, actuals, predictions),
            ]
            run_concurrently(events.sparkSession, tasks)

    def _settle(
        self, batch_id: int, actuals: DataFrame, predictions: DataFrame
    ) -> None:
        affected_keys = actuals.select(ROW_ID).union(predictions.select(ROW_ID))

        def union_with_history(
            store: RangePartitionedStore, batch_df: DataFrame
        ) -> DataFrame:
            history_df = store.earlier_rows(batch_id, affected_keys).selectExpr(
                "*", "false AS is_new"
            )
            return batch_df.selectExpr("*", "true AS is_new").unionByName(history_df)

        deltas = _compute_error_deltas(
            union_with_history(self._actuals, actuals),
            union_with_history(self._predictions, predictions),
        )
        error_totals = (
            deltas.unionByName(self._balances.version(batch_id - 1))
            .groupBy(*_KEYS, "size")
            .agg(*(F.sum(name).alias(name) for name in ("n", "errors", "squares")))
            .filter("n > 0")
        )
        self.errors.publish(
            batch_id,
            _compute_error_metrics(self._balances.publish(batch_id, error_totals)),
        )

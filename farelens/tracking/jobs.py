"""Jobs that report on logged experiment runs, metrics and artifacts."""

from pyspark.sql import DataFrame, SparkSession

from farelens import layout
from farelens.sources.tables import read_table
from farelens.tracking import artifacts, metrics
from farelens.workspace import Workspace


def _read_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "runs"), read_table(
        spark, data_dir, "run_metrics"
    )


def best_trial_per_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best trial in each logged hyperparameter sweep."""
    return metrics.find_best_trials(*_read_runs_and_metrics(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's logged error on baseline versus engineered features, per workspace."""
    return metrics.compare_feature_sets(*_read_runs_and_metrics(spark, data_dir))


def metric_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an alert for each run whose final drift or error increase exceeds a threshold."""
    alerts = metrics.find_alerts(*_read_runs_and_metrics(spark, data_dir))
    return Workspace(spark, output_dir).write(
        layout.report("tracking", "alerts"), alerts
    )


def artifact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign version numbers to each logged dataset, scaler, model and report, and flag the latest."""
    return artifacts.versions(read_table(spark, data_dir, "artifact_log"))


def artifact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model version to its run, dataset version and feature version."""
    return artifacts.build_lineage(
        read_table(spark, data_dir, "artifact_log"), read_table(spark, data_dir, "runs")
    )

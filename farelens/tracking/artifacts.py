"""Artifact versioning, and dataset and feature lineage for each model version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.json_fields import list_length
from farelens.operators.joins import salted_left_join
from farelens.operators.ordering import with_rank
from farelens.scratch import checkpoint

_ARTIFACT_KEYS = ["workspace_id", "artifact_name"]
_LOG_ENTRY_COLUMNS = ["log_id", *_ARTIFACT_KEYS, "artifact_type", "run_id", "logged_at"]


def _assign_versions(log_entries: DataFrame) -> DataFrame:
    """Deduplicate log entries and add a 1-based `version` per artifact, along with its `version_label`."""
    versioned = with_rank(
        log_entries.distinct(), _ARTIFACT_KEYS, ["logged_at", "log_id"], "version"
    )
    return checkpoint(
        versioned.withColumn("version_label", F.expr("'v' || (version - 1)"))
    )


def versions(artifact_log: DataFrame) -> DataFrame:
    """Return each log entry's artifact version, the previous version's log ID, and whether it is the latest."""
    versioned = _assign_versions(artifact_log.select(*_LOG_ENTRY_COLUMNS))
    # A self-join on version spreads a long history across tasks, whereas `lag` would need it in a single partition.
    previous = versioned.selectExpr(
        *_ARTIFACT_KEYS, "version + 1 AS version", "log_id AS previous_log_id"
    )
    return versioned.join(previous, [*_ARTIFACT_KEYS, "version"], "left").selectExpr(
        *_LOG_ENTRY_COLUMNS[:-1],
        "version_label",
        "previous_log_id",
        "version = version_total AS is_latest",
    )


def build_lineage(artifact_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each model version to its run and to the latest dataset and feature versions logged by that run."""
    n_steps = F.when(
        F.col("artifact_type") == "feature", list_length("metadata", "active_steps")
    )
    versioned = _assign_versions(
        artifact_log.select(*_LOG_ENTRY_COLUMNS, n_steps.alias("n_steps"))
    )
    entry_struct = "struct(logged_at, log_id, artifact_name, version_label, n_steps)"
    run_keys = ["workspace_id", "run_id"]
    latest_exprs = (
        F.expr(f"max(IF(artifact_type = '{kind}', {entry_struct}, NULL)) AS {kind}")
        for kind in ("dataset", "feature")
    )
    run_artifacts = (
        versioned.groupBy(*run_keys)
        .agg(*latest_exprs)
        .join(runs.select("run_id", "run_name"), "run_id", "left")
    )
    return salted_left_join(
        versioned.filter("artifact_type = 'model'"), run_artifacts, run_keys, "log_id"
    ).selectExpr(
        "log_id",
        *run_keys,
        "run_name",
        "artifact_name AS model_name",
        "version_label AS model_version",
        "dataset.artifact_name AS dataset_name",
        "dataset.version_label AS dataset_version",
        "feature.artifact_name AS feature_name",
        "feature.version_label AS feature_version",
        "feature.n_steps AS n_active_features",
    )

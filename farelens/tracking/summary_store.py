"""Persisted summary of each run's final metrics, updated incrementally from log batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens import layout
from farelens.functions.json_fields import text_field
from farelens.schema import TABLES, to_ddl
from farelens.scratch import checkpoint
from farelens.tracking.metrics import RECENCY_KEY, get_final_metrics
from farelens.workspace import Workspace

RUNS_PATH = f"{layout.TRACKING}/summary/runs"
INDEXES_PATH = f"{layout.TRACKING}/summary/indexes"
FINAL_METRICS_PATH = f"{layout.TRACKING}/summary/finals"

# Summaries are partitioned by run start month, since batches mostly update recent runs.
_PARTITION_COLUMN = "started_month"
_KEYS = ["run_id", "metric", _PARTITION_COLUMN]
_SCHEMA = to_ddl(TABLES["run_metrics"] | {_PARTITION_COLUMN: "string"})


def _collect_partition_months(df: DataFrame) -> list[str]:
    return [
        row[_PARTITION_COLUMN]
        for row in df.select(_PARTITION_COLUMN).distinct().collect()
    ]


class SummaryStore:
    """Stores one row per run and metric. Merges are idempotent, independent of batch order and safe to retry."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def store_runs(self, runs: DataFrame) -> None:
        """Store the known runs with their config, tags, group and type. Metrics for unknown runs are ignored."""
        self.workspace.write(RUNS_PATH, runs)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the batch's new or more recent values, rewriting only the month partitions that change.

        Changed partitions are written as a new version, which is committed by writing its index. A merge therefore
        reads no history, and an interrupted merge leaves the committed data unchanged.
        """
        index = self._index()
        run_months_df = self.workspace.read(RUNS_PATH).selectExpr(
            "run_id", f"date_format(started_at, 'yyyy-MM') AS {_PARTITION_COLUMN}"
        )
        incoming_df = checkpoint(
            get_final_metrics(batch_df).join(run_months_df, "run_id")
        )
        existing_df = self._read_months(
            index, _collect_partition_months(incoming_df)
        ).selectExpr(*_KEYS, f"{RECENCY_KEY} AS stored")
        changes_df = (
            incoming_df.join(existing_df, _KEYS, "left")
            .filter(f"stored IS NULL OR {RECENCY_KEY} > stored")
            .drop("stored")
        )
        if changed_months := _collect_partition_months(changes_df):
            version = max(index.values(), default=0) + 1
            merged_df = get_final_metrics(
                self._read_months(index, changed_months).unionByName(changes_df), _KEYS
            )
            self.workspace.write(
                f"{FINAL_METRICS_PATH}/{version}",
                merged_df.withColumn("month", F.col(_PARTITION_COLUMN)),
                "month",
            )
            self.workspace.write_json(
                f"{INDEXES_PATH}/{version}",
                index | dict.fromkeys(changed_months, version),
            )

    def read(self) -> DataFrame:
        """Return the stored final metrics joined with their run metadata."""
        runs = self.workspace.read(RUNS_PATH).select(
            "run_id",
            "workspace_id",
            "run_name",
            F.expr("coalesce(array_size(run_tags), 0) AS n_tags"),
            text_field("config", "model_type").alias("model_type"),
        )
        index = self._index()
        return (
            self._read_months(index, index).drop(_PARTITION_COLUMN).join(runs, "run_id")
        )

    def _index(self) -> dict[str, int]:
        """Return the mapping from each month partition to its current version."""
        return self.workspace.newest_json(INDEXES_PATH) or {}

    def _read_months(self, index: dict[str, int], months: Iterable[str]) -> DataFrame:
        partition_paths = [
            f"{FINAL_METRICS_PATH}/{index[month]}/month={month}"
            for month in months
            if month in index
        ]
        return self.workspace.read_parts(partition_paths, _SCHEMA)

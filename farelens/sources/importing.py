"""Import monthly files whose records have no IDs into a trips table.

A record's `row_id` packs the month index into the high bits and the row number within that month's file into the low
bits. It is deterministic, regardless of when the file is imported or which other files are imported with it.
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens import layout
from farelens.operators.joins import broadcast_if_small
from farelens.schema import FILE_MONTH, ROW_ID, TRIP_COLUMNS, to_ddl
from farelens.session import create_local_df, run_concurrently
from farelens.sources.monthly_files import conformed, list_months
from farelens.sources.tables import table_path
from farelens.workspace import Workspace

IMPORTED_TRIPS = table_path(layout.DATA, "trips")

_FILE_ROW_BITS = 40
_IMPORT_RUNS_DIR = "imports"
_COMMIT_MARKER = "_import.json"
_SOURCE_COLUMNS = {
    name: dtype
    for name, dtype in TRIP_COLUMNS.items()
    if name not in (ROW_ID, FILE_MONTH)
}
_IMPORTED_COLUMNS = {
    FILE_MONTH: "string",
    "file_row": "bigint",
    ROW_ID: "bigint",
    "import_run": "int",
} | _SOURCE_COLUMNS


def _read_with_row_ids(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Read a month's records and add `file_row` and `row_id`, using the Parquet row index to avoid a sort."""
    raw_df = spark.read.parquet(path)
    records = raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.row_index",
        *conformed(raw_df, month, _SOURCE_COLUMNS),
    )
    # Collects only one row per part file, sorted by path.
    part_counts = dict(sorted(records.groupBy("file_path").count().collect()))
    offsets = create_local_df(
        spark,
        zip(part_counts, accumulate(part_counts.values(), initial=1)),
        "file_path string, first_row bigint",
    )
    year, month_num = map(int, month.split("-"))
    return (
        records.join(broadcast_if_small(offsets), "file_path")
        .selectExpr("first_row + row_index AS file_row", *_SOURCE_COLUMNS)
        .withColumn(
            ROW_ID, F.col("file_row") + (12 * year + month_num - 1 << _FILE_ROW_BITS)
        )
    )


def _partition_path(month: str) -> str:
    return f"{IMPORTED_TRIPS}/{FILE_MONTH}={month}"


def _list_committed_months(workspace: Workspace) -> list[str]:
    months = (
        name.partition("=")[2]
        for name in workspace.files.children(workspace.path(IMPORTED_TRIPS))
    )
    return [
        month
        for month in months
        if workspace.read_json(f"{_partition_path(month)}/{_COMMIT_MARKER}")
    ]


def _find_monthly_files(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Map each valid calendar month in `source_dir` to its file path."""
    paths = {}
    for path, month in list_months(spark, source_dir).items():
        if 1 <= int(month[-2:]) <= 12 and paths.setdefault(month, path) != path:
            raise ValueError(f"Both {paths[month]} and {path} claim to be {month}")
    return paths


def import_months(workspace: Workspace, source_dir: str) -> None:
    """Add the monthly files in `source_dir` to the workspace's trips table, skipping months already imported.

    Each month is staged, moved into the table and only then given a commit marker, so an interrupted run never leaves
    a partial month marked as imported. An existing partition without a marker is quarantined rather than deleted.
    """
    spark = workspace.spark
    fs = workspace.files
    committed_months = _list_committed_months(workspace)
    pending = {
        month: path
        for month, path in _find_monthly_files(spark, source_dir).items()
        if month not in committed_months
    }
    run_id = max(workspace.versions(_IMPORT_RUNS_DIR), default=0) + 1
    first_run_by_month = dict.fromkeys(pending, run_id) | (
        workspace.newest_json(_IMPORT_RUNS_DIR) or {}
    )
    workspace.write_json(f"{_IMPORT_RUNS_DIR}/{run_id}", first_run_by_month)
    staging_dir = workspace.path(f"{_IMPORT_RUNS_DIR}/staging/{run_id}")

    def import_month(month: str, path: str) -> None:
        staging_path = f"{staging_dir}/{month}"
        destination = workspace.path(_partition_path(month))
        _read_with_row_ids(spark, path, month).withColumn(
            "import_run", F.lit(first_run_by_month[month])
        ).write.parquet(staging_path)
        if fs.exists(destination):
            fs.move(destination, f"{staging_dir}/incomplete/{month}")
        fs.move(staging_path, destination)
        workspace.write_json(
            f"{_partition_path(month)}/{_COMMIT_MARKER}",
            {"import_run": first_run_by_month[month], "file": path},
        )

    run_concurrently(
        spark, [partial(import_month, month, path) for month, path in pending.items()]
    )


def read_imported(workspace: Workspace) -> DataFrame:
    """Read trips from committed months, including `file_row` and the `import_run` that first discovered them."""
    trips = workspace.read_or_empty(IMPORTED_TRIPS, to_ddl(_IMPORTED_COLUMNS))
    return trips.filter(
        F.col(FILE_MONTH).isin(_list_committed_months(workspace))
    ).selectExpr(*_IMPORTED_COLUMNS)

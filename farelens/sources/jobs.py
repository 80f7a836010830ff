"""Raw data ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from farelens import layout
from farelens.sources import importing, landing
from farelens.sources.tables import read_table
from farelens.sources.zones import build_pick_list, read_zone_csv, write_zone_csv
from farelens.workspace import Workspace


def sync_monthly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Land the target monthly trip files in their split directories and report which are missing.

    Months that have already landed are skipped, so the job is idempotent and safe to restart. A dry run only reports.
    """
    workspace = Workspace(spark, output_dir)
    targets = landing.list_targets(read_table(spark, data_dir, "file_targets"))
    if not dry_run:
        landing.land(workspace, read_table(spark, data_dir, "trips"), targets)
    return landing.inventory(workspace, targets)


def import_monthly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of monthly trip files without IDs, assigning each record a stable `row_id`.

    For this job, `data_dir` contains the monthly files directly. They are loaded into the `trips` table in the
    workspace's `data` directory for downstream jobs. Months already imported are skipped and keep their IDs.
    """
    workspace = Workspace(spark, output_dir)
    importing.import_months(workspace, data_dir)
    return importing.read_imported(workspace)


def load_zone_pick_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the zone lookup as CSV, then build the sorted rider-facing pick list from that file."""
    workspace = Workspace(spark, output_dir)
    write_zone_csv(workspace, read_table(spark, data_dir, "zones"))
    return build_pick_list(read_zone_csv(spark, workspace.path(layout.ZONE_LOOKUP)))

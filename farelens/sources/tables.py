"""Read input tables with their declared schemas, and split trips into training, drift and holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.files import FileSystemClient
from farelens.schema import FILE_MONTH, TABLES, to_ddl
from farelens.workspace import Workspace

DRIFT_MONTH_SETTING = "spark.farelens.driftMonth"
DEFAULT_DRIFT_MONTH = "2025-12"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table at `<name>.parquet` as a stream that processes new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    # The file stream source requires a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        path
        if FileSystemClient(spark, path).is_folder(path)
        else table_path(data_dir, f"{{{name}}}")
    )


def get_drift_month(spark: SparkSession) -> str:
    """Return the file month monitored for drift. Earlier months are used for training and later ones for testing."""
    return spark.conf.get(DRIFT_MONTH_SETTING, DEFAULT_DRIFT_MONTH)


def open_workspace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    sample_size: int | None = None,
) -> Workspace:
    """Open a workspace with this run's provenance (trips, split and sample size), used to detect stale outputs."""
    fs = FileSystemClient(spark, data_dir)
    trips_path = table_path(data_dir, "trips")
    provenance = {
        "trips": fs.qualified(trips_path),
        "n_bytes": fs.total_bytes(trips_path),
        "drift_month": get_drift_month(spark),
    }
    return Workspace(spark, output_dir, provenance | {"sample_size": sample_size})


def train_months(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col(FILE_MONTH) < get_drift_month(trips.sparkSession))


def filter_drift_month(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col(FILE_MONTH) == get_drift_month(trips.sparkSession))


def held_out_months(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col(FILE_MONTH) > get_drift_month(trips.sparkSession))

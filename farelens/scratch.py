"""Storage for intermediate results in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelens.files import FileSystemClient


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Without that setting, a local session gets a temporary one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = f"file:{tempfile.gettempdir()}/farelens-{uuid.uuid4().hex}"
        FileSystemClient(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/farelens/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow or aggregated DataFrame to avoid recomputation when a plan reads it several times."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    Prefer this to `checkpoint` for wide, trip-level data: Parquet compresses and allows column and partition pruning.
    """
    spark = rows.sparkSession
    temp_dir = new_scratch_path(spark, "scratch")
    FileSystemClient(spark, temp_dir).make_temporary_folder(temp_dir)
    rows.write.parquet(f"{temp_dir}/rows", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the context.

    Unlike checkpointing, this preserves lineage and does not accumulate files in a long-running stream.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

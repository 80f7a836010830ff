"""Helpers for building a Spark session and sharing it between concurrent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_TASKS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's default settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("farelens").config(
        map={
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.hugeMethodLimit": "8000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds them in the query plan, so no Python worker starts."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable],
    max_workers: int = MAX_CONCURRENT_TASKS,
) -> list:
    """Run independent Spark jobs in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]

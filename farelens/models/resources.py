"""Partitioning and concurrency for iterative model training. Both can be overridden in the Spark session config."""

import math

from pyspark.sql import SparkSession

from farelens.session import MAX_CONCURRENT_TASKS

ROWS_PER_TASK_SETTING = "spark.farelens.fit.rowsPerTask"
CONCURRENT_FITS_SETTING = "spark.farelens.fit.concurrentFits"

MAX_PARTITION_ROWS = 250_000


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to train on.

    Training launches many jobs, so small datasets get few partitions by default. The count is independent of cluster size.
    """
    if rows_per_task := spark.conf.get(ROWS_PER_TASK_SETTING, None):
        return math.ceil(n_rows / int(rows_per_task))
    return math.ceil(max(math.sqrt(n_rows) / 64, n_rows / MAX_PARTITION_ROWS))


def get_max_concurrent_fits(spark: SparkSession) -> int:
    """Return the limit on concurrent fits. Each running tree-based fit caches its own binned copy of the data."""
    return int(spark.conf.get(CONCURRENT_FITS_SETTING, str(MAX_CONCURRENT_TASKS)))

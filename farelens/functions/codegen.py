"""Keep Spark's generated code small enough for JIT compilation."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**31 - 1


def end_compiled_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing or shuffling the data.

    The full set of engineered features, or the inputs of several models, compiles to one method of over 8,000
    bytes, which the JVM won't JIT-compile. Split into stages, it runs five times faster. Coalescing to more
    partitions than exist preserves every partition and adds a boundary without a shuffle.
    """
    return rows.coalesce(_MAX_PARTITIONS)

"""Tests for multi-pass aggregation over the same DataFrame."""

import numpy as np

from farelens.operators.array_sums import repeated_sums, sum_over_tasks


def test_repeated_sums_preprocesses_rows_once_and_reuses_blocks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    df = spark.range(2000, numPartitions=3)
    columns = ["id", "id % 2", "nullif(id % 5, 0)"]
    preprocessed_count = spark.sparkContext.accumulator(0)

    def preprocess(matrix):
        preprocessed_count.add(len(matrix))
        return 2 * matrix

    def sum_weighted_by_position(blocks):
        for block_number, (group, matrix) in enumerate(blocks, 1):
            yield group, block_number * np.arange(len(matrix)) @ np.nan_to_num(matrix)

    expected = 2 * sum_over_tasks(df, columns, sum_weighted_by_position)[0]
    with repeated_sums(df, columns, preprocess) as aggregate:
        assert [aggregate(sum_weighted_by_position)[0].tolist() for _ in range(3)] == [
            expected.tolist()
        ] * 3
    assert preprocessed_count.value == 2000

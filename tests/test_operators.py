"""Compare the generic operators with NumPy on both the small-input and large-input code paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from farelens.operators.array_sums import count_wide_columns, sum_over_blocks
from farelens.operators.distributions import compute_distribution, percentile
from farelens.operators.joins import broadcast_if_small, join_lookup, salted_left_join
from farelens.operators.ordering import (
    take_first_rows,
    values_at_ranks,
    with_position,
    with_rank,
)
from farelens.operators.scaling import Scaler
from farelens.session import create_local_df

RNG = np.random.default_rng(3)
SAMPLES = {
    "smooth": RNG.lognormal(1, 1, 701),
    "tied": RNG.integers(0, 4, 301).astype(float),
    "outlier": np.append(RNG.normal(10, 1, 200), 1e5),
    "constant": np.full(9, 2.5),
    "single": np.array([-1.0]),
}
SHIFTED_SAMPLES = {
    name: np.append(values[::2] * 1.25, values[1::3])
    for name, values in SAMPLES.items()
}


def make_grouped_df(spark, samples):
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values.tolist(), None]
    ]
    return create_local_df(spark, rows, "g string, x double")


def compute_ks_and_wasserstein(reference, current):
    grid = np.unique(np.append(reference, current))
    cdf_diffs = np.abs(
        np.subtract(
            *(
                np.sort(sample).searchsorted(grid, "right") / len(sample)
                for sample in (reference, current)
            )
        )
    )
    return cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(grid)


def test_with_rank_handles_skewed_and_null_keys(spark, either_size):
    df = spark.range(900).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 2 = 0 THEN id % 7 END AS g", "-id AS x"
    )
    ranked = with_rank(df, ["g"], ["x"], "place").collect()
    for key in {row.g for row in ranked}:
        group_rows = sorted(
            (row for row in ranked if row.g == key), key=lambda row: row.x
        )
        assert [(row.place, row.place_total) for row in group_rows] == [
            (n + 1, len(group_rows)) for n in range(len(group_rows))
        ]
    assert len(ranked) == 900


def test_positions_are_consecutive_with_ties_on_first_sort_key(spark, either_size):
    df = spark.range(200_000).selectExpr(
        "id", "IF(id % 3 = 0, 5, hash(id)) AS x", "sha2(string(id), 256) AS padding"
    )
    numbered_df = with_position(df, ["x", "id"], "position")
    assert len(numbered_df.inputFiles()) > 1
    sorted_pdf = numbered_df.drop("padding").toPandas().sort_values(["x", "id"])
    assert sorted_pdf.position.tolist() == list(range(1, 200_001))
    assert {row.id for row in take_first_rows(df, ["x", "id"], 7).collect()} == set(
        sorted_pdf.id[:7]
    )


def test_values_at_ranks_handles_duplicates_and_extreme_values(spark):
    values = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[7] * 20,
            *range(-9, 9),
            *(3**power for power in range(39)),
        ]
    )
    df = create_local_df(
        spark, [(value,) for value in [*values[::-1], None]], "value bigint"
    )
    assert values_at_ranks(df, "value", range(1, len(values) + 1)) == values
    assert values_at_ranks(df, "value", [70, 25]) == [values[69], values[24]]


def test_percentiles_match_numpy(spark, either_size):
    probabilities = [0, 0.05, 0.3, 0.5, 0.995, 1]
    result_df = (
        compute_distribution(make_grouped_df(spark, SAMPLES), "x", ["g"])
        .groupBy("g")
        .agg(*map(percentile, probabilities))
    )
    assert {name: values for name, *values in result_df.collect()} == {
        name: pytest.approx(np.quantile(values, probabilities).tolist())
        for name, values in SAMPLES.items()
    }


def test_scaler_round_trips_and_scales_constant_column_to_zero(spark, workspace):
    df = create_local_df(
        spark,
        [(0.1, 1.0, 7), (0.1, 3.0, 8), (0.1, None, 9)],
        "constant double, x double, other int",
    )
    Scaler.fit(df, ["constant", "x"]).save(workspace, "scaler.json")
    assert Scaler.load(workspace, "scaler.json").transform(df).collect() == [
        (0, -1, 7),
        (0, 1, 8),
        (0, None, 9),
    ]
    assert Scaler.fit(df.limit(0), ["x"]).to_frame(spark).isEmpty()


def test_lookup_and_salted_joins_match_left_join(spark, either_size):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id > 10 THEN id % 5 END AS k"
    )
    lookup_df = create_local_df(spark, [(1, 10), (2, 20), (9, 90)], "k long, v int")
    expected = sorted(df.join(lookup_df, "k", "left").select("id", "v").collect())
    assert (
        sorted(
            join_lookup(df, F.col("k"), broadcast_if_small(lookup_df), "t")
            .select("id", "t_v")
            .collect()
        )
        == expected
    )
    assert (
        sorted(salted_left_join(df, lookup_df, ["k"], "id").select("id", "v").collect())
        == expected
    )


def test_array_statistics_aggregate_across_batches_and_partitions(spark):
    df = spark.range(0, 50_000, 1, 3).selectExpr("id", "nullif(id % 3, 2) AS x")
    sums = sum_over_blocks(
        df, ["id", "1"], lambda _, block: block.sum(axis=0), F.expr("id % 2")
    )
    assert {group: totals.tolist() for group, totals in sums.items()} == {
        g: [sum(range(g, 50_000, 2)), 25_000] for g in (0, 1)
    }
    assert sorted(count_wide_columns(df, ["x", "7"]).collect()) == [
        (0, 0, 16_667),
        (0, 1, 16_667),
        (1, 7, 50_000),
    ]


def sampled_ids(df):
    return sorted(row.id for row in df.collect())

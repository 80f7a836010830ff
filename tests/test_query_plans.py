"""Check the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from farelens import scratch
from farelens.evaluation.jobs import largest_errors
from farelens.exploration.jobs import fare_by_rate_code
from farelens.features import sets
from farelens.operators import joins
from farelens.quality.cleaning import clean_train
from farelens.quality.jobs import cleaning_waterfall, validate_raw_trips
from farelens.sources.tables import read_table
from farelens.sources.zones import ZoneTables
from tests.support import physical_plan, run_sql

JIT_METHOD_SIZE_LIMIT = 8000


def scaled_features(spark, data_dir):
    feature_set = sets.engineered_set(ZoneTables.read(spark, data_dir))
    train_df = sets.filter_trainable(
        feature_set.derive(clean_train(read_table(spark, data_dir, "trips")))
    )
    return sets.fit_scaler(train_df, feature_set.features).transform(train_df)


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small, configure
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    plan = physical_plan(fare_by_rate_code(spark, small))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "LessThan(file_month,2025-12)" in pushed_filters
        and "LessThan(total_amount,500.0)" in pushed_filters
    )
    assert "tolls_amount" not in read_schema and "row_id" not in read_schema


@pytest.mark.parametrize("job", [validate_raw_trips, cleaning_waterfall])
def test_all_rules_share_one_scan(spark, small, job):
    assert physical_plan(job(spark, small)).count("FileScan") == 1


def test_feature_plan_has_no_shuffles_or_python_udfs(spark, small, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(scaled_features(spark, small))
    assert (plan.count("FileScan"), plan.count("BroadcastHashJoin")) == (1, 4)
    assert "partitioning" not in plan and "Python" not in plan


def test_feature_codegen_stays_below_jit_method_size_limit(spark, small, configure):
    configure("spark.sql.adaptive.enabled", "false")
    stages = scaled_features(spark, small)._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < max(method_sizes) < JIT_METHOD_SIZE_LIMIT


def test_lookup_above_row_limit_is_not_broadcast(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    plans = [
        physical_plan(
            spark.range(99).join(joins.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_largest_errors_applies_window_group_limit_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", physical_plan(largest_errors(spark, small))
    )


def test_row_id_filter_for_test_months_is_pushed_down_to_predictions_scan(
    spark, small, configure
):
    configure("spark.sql.maxMetadataStringLength", "5000")
    min_test_id = run_sql(
        small, "SELECT min(row_id) FROM trips WHERE file_month > '2025-12'"
    )[0][0].as_py()
    (scan,) = (
        line
        for line in physical_plan(largest_errors(spark, small)).splitlines()
        if "predictions." in line
    )
    assert (
        f"GreaterThanOrEqual(row_id,{min_test_id})"
        in scan.partition("PushedFilters")[2]
    )


def test_intermediate_results_are_written_to_scratch_dir(spark):
    scratch_dir = scratch.get_scratch_dir(spark).removeprefix("file:")
    assert all(
        scratch_dir in path
        for path in scratch.scratch_table(spark.range(3)).inputFiles()
    )
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_session)

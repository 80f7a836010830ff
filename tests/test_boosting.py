"""Tests that compare histogram-based gradient boosting with MLlib's GBTRegressor."""

import gc
import weakref
from itertools import chain

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from farelens.models import binning, boosting, trees
from farelens.models.specs import ModelSpec
from farelens.models.store import load_model, save_model
from farelens.models.trainer import Trainer
from farelens.schema import TARGET

FEATURES = ["miles", "zone", "is_airport", "hour", "constant"]


@pytest.fixture(autouse=True)
def thawed_afterwards():
    """Undo gc.freeze() after each test, since some tests run executor code in this process."""
    yield
    gc.unfreeze()


def make_synthetic_trips(spark, n_rows):
    """Generate unique synthetic trips with a zone-derived airport flag and some null hours."""
    df = spark.range(n_rows).selectExpr(
        "id AS row_id",
        "hash(id) / 4e8 AS miles",
        "pmod(hash(id, 1), 200) AS zone",
        "int(pmod(hash(id, 1), 200) % 7 = 0) AS is_airport",
        "nullif(pmod(hash(id, 2), 25), 24) AS hour",
        "1D AS constant",
        "1 + id % 3 / 2 AS weight",
    )
    fare_expr = "30 + miles * (2 + zone / 100) + 9 * is_airport + 3 * sin(coalesce(hour, 0)) + hash(row_id, 3) / 1e9"
    return df.selectExpr("*", f"{fare_expr} AS {TARGET}")


def predict_fares(model, df):
    return (
        model.predict(df)
        .select("row_id", "predicted")
        .toPandas()
        .sort_values("row_id")
        .predicted.to_numpy()
    )


def force_large_table_path(monkeypatch):
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "CHUNK_ROWS", 1500)
    monkeypatch.setattr(boosting, "LONGEST_CHAIN", 3)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 9000)
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda *_: pytest.fail("A large table went to MLlib's booster"),
    )


@pytest.mark.parametrize(
    ("n_rows", "weight", "depth"),
    [(50_000, "1", 4), (20_000, "weight", 3), (3000, "1", 8)],
)
def test_binned_boosting_matches_mllib(
    spark, workspace, monkeypatch, n_rows, weight, depth
):
    df = make_synthetic_trips(spark, n_rows)
    spec = ModelSpec.of(
        "gradient_boosting", n_estimators=5, max_depth=depth, min_samples_leaf=15
    )
    expected = Trainer(df, FEATURES, weight).fit(spec)
    force_large_table_path(monkeypatch)
    save_model(
        workspace, "model", Trainer(df.repartition(5), FEATURES, weight).fit(spec)
    )
    model = load_model(workspace, "model")
    truncated_spec = ModelSpec.from_config(spec.config | {"n_estimators": 2})
    np.testing.assert_allclose(
        predict_fares(model, df), predict_fares(expected, df), rtol=1e-9
    )
    np.testing.assert_allclose(
        predict_fares(model.shortened(truncated_spec), df),
        predict_fares(expected.shortened(truncated_spec), df),
        rtol=1e-9,
    )
    assert model.importances() == pytest.approx(expected.importances())


def test_binned_boosting_without_valid_splits_predicts_mean_and_unpersists(
    spark, monkeypatch
):
    force_large_table_path(monkeypatch)
    df = make_synthetic_trips(spark, 200)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = Trainer(df, ["constant"]).fit(
        ModelSpec.of("gradient_boosting", n_estimators=2)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert predict_fares(model, df) == pytest.approx(
        df.selectExpr(f"avg({TARGET})").first()[0]
    )


def test_binning_rejects_nan_features(spark, monkeypatch):
    force_large_table_path(monkeypatch)
    df = make_synthetic_trips(spark, 200).selectExpr(
        "*", "IF(row_id = 7, double('nan'), miles) AS broken"
    )
    with pytest.raises(Exception, match="must be finite"):
        Trainer(df, ["broken"]).fit(ModelSpec.of("gradient_boosting"))


def test_boosting_trials_share_data_passes_without_changing_scores(spark, monkeypatch):
    df = make_synthetic_trips(spark, 30_000)
    original_grow = boosting._grow
    fits_per_round = []
    hyperparams = [(2, 3, 0.2), (3, 2, 0.3), (2, 2, 0.3)]
    specs = [
        ModelSpec.of(
            "gradient_boosting",
            n_estimators=n_trees,
            max_depth=depth,
            learning_rate=rate,
        )
        for n_trees, depth, rate in hyperparams
    ]
    expected = Trainer(df, FEATURES).cross_validate(specs)
    force_large_table_path(monkeypatch)
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda active_fits, *args: fits_per_round.append(len(active_fits))
        or original_grow(active_fits, *args),
    )
    scores = Trainer(df, FEATURES).cross_validate(specs)
    assert [scores[spec].mae for spec in specs] == pytest.approx(
        [expected[spec].mae for spec in specs], rel=1e-9
    )
    assert sorted(fits_per_round) == [1] * 3 + [2] * 6


def build_two_bin_histograms(chunks, n_chunks, n_fits=1):
    """Return the root-node histograms for a block with a single two-bin feature."""
    partition = chain([([([0], np.array([[0, 1]]))], n_chunks)], chunks)
    node_bounds = dict.fromkeys(range(n_fits), np.array([[[0], [1]]]))
    (histograms,) = boosting._all_histograms(node_bounds, np.array([0, 2]), partition)
    return histograms.tolist()


def test_histogram_pass_releases_processed_chunks():
    residual_refs = []

    def generate_chunks():
        for _ in range(10):
            assert sum(ref() is not None for ref in residual_refs) <= 1
            residuals = np.array([1.0, 2.0, 4.0])
            residual_refs.append(weakref.ref(residuals))
            yield [np.array([0, 1, 1], np.uint8)], {0: residuals, 1: -residuals}, None

    assert build_two_bin_histograms(generate_chunks(), 10, 2) == [
        [[10, 20], [10, 20], [10, 60]],
        [[10, 20], [10, 20], [-10, -60]],
    ]


def test_histogram_accumulates_only_non_unit_integer_weights():
    accumulator = boosting._HistogramAccumulator(
        np.array([[[0], [1]]]), [([0], np.array([[0, 1]]))]
    )
    accumulator.add(
        [np.array([0, 0, 1, 1, 1], np.uint8)],
        np.ones(5),
        np.array([1, 1, 3, 0, 1], np.uint8),
    )
    assert accumulator.surpluses[0].tolist() == [0, 1]
    assert accumulator.histograms(np.array([0, 2])).tolist() == [
        [[2, 3], [2, 4], [2, 3]]
    ]


def test_histogram_preserves_precision_of_tiny_weights():
    chunk = (
        [np.array([0, 1, 1], np.uint8)],
        {0: np.ones(3)},
        np.array([1e-30, 1.0, 0.5]),
    )
    assert build_two_bin_histograms([chunk], 1) == [[[1, 2], [1e-30, 1.5], [1, 2]]]


def test_histogram_pass_limits_gc_scans_to_new_objects():
    chunk = [np.array([0, 1], np.uint8)], {0: np.ones(2)}, None
    build_two_bin_histograms([chunk], 1)
    new_object = [chunk]
    build_two_bin_histograms([chunk], 1)
    tracked_objects = gc.get_objects()
    assert len(tracked_objects) < 5000 and any(
        obj is new_object for obj in tracked_objects
    )


@pytest.mark.parametrize("weight", ["1", "weight", "1 + row_id % 3"])
def test_rows_with_identical_bins_are_merged_and_predictions_match_mllib(
    spark, monkeypatch, weight
):
    df = make_synthetic_trips(spark, 30_000)
    features = ["is_airport", "hour"]
    spec = ModelSpec.of(
        "gradient_boosting", n_estimators=3, max_depth=3, min_samples_leaf=400
    )
    expected = Trainer(df, features, weight).fit(spec)
    force_large_table_path(monkeypatch)
    trainer = Trainer(df.repartition(5), features, weight)
    assert trainer._binned(None).blocks.map(lambda block: len(block[1])).sum() == 2 * 24
    np.testing.assert_allclose(
        predict_fares(trainer.fit(spec), df), predict_fares(expected, df), rtol=1e-9
    )


def test_merge_keeps_rows_distinct_when_composite_key_would_overflow():
    keys = [np.array([0, 1, 0, 0])] + [np.array([0, 0, 1, 0])] * 70
    ones = np.ones(4, np.uint8)
    _, targets, _, counts = binning._merge_batches(
        [
            (
                list(map(binning._dictionary_encode, keys)),
                np.array([1.0, 2, 4, 8]),
                ones,
                ones,
            )
        ]
    )
    assert sorted(zip(targets, counts)) == [(2, 1), (4, 1), (9, 2)]


@pytest.mark.parametrize(
    ("features", "depth"),
    [(FEATURES, 3), (FEATURES, 7), (["is_airport"], 2), (["zero"], 2)],
)
def test_boosting_predicts_by_lookup_and_matches_tree_traversal(
    spark, monkeypatch, features, depth
):
    df = make_synthetic_trips(spark, 3000).withColumn("zero", F.lit(0))
    spec = ModelSpec.of(
        "gradient_boosting", n_estimators=3, max_depth=depth, min_samples_leaf=5
    )
    model = Trainer(df, features).fit(spec)
    edge_case_expr = "array(double('nan'), double('inf'), double('-inf'), NULL, miles, miles, miles, miles)[row_id % 8]"
    df = df.withColumn("miles", F.expr(edge_case_expr))
    traversal_predictions = (
        model.predict(df, leaves="leaves")
        .orderBy("row_id")
        .select("predicted")
        .toPandas()
        .predicted
    )
    monkeypatch.setattr(
        trees.TreeModel,
        "_transform",
        lambda *_: pytest.fail("The trees were walked row by row"),
    )
    np.testing.assert_allclose(
        predict_fares(model, df), traversal_predictions, rtol=1e-13
    )
    np.testing.assert_array_equal(
        predict_fares(model, df.repartition(3)), predict_fares(model, df)
    )


def test_binary_features_are_bit_packed_for_binning(spark, monkeypatch):
    flags = {f"flag_{i}": F.expr(f"pmod(hash(row_id, {i}), 2)") for i in range(55)}
    df = make_synthetic_trips(spark, 2000).withColumns(flags)
    df = df.withColumn(
        TARGET, F.expr(f"{TARGET} + 30 * flag_0 + 40 * flag_51 + 50 * flag_54")
    )
    spec = ModelSpec.of("gradient_boosting", n_estimators=2, max_depth=4)
    features = ["miles", *flags]
    expected = Trainer(df, features).fit(spec)
    force_large_table_path(monkeypatch)
    original_map_in_arrow = type(df).mapInArrow
    row_widths = []

    def spy_map_in_arrow(input_df, *args):
        row_widths.append(len(input_df.first().cells))
        return original_map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    np.testing.assert_allclose(
        predict_fares(Trainer(df, features).fit(spec), df),
        predict_fares(expected, df),
        rtol=1e-9,
    )
    assert row_widths == [
        len(
            [
                "first 52 flags",
                "miles",
                "flag_52",
                "flag_53",
                "flag_54",
                "target",
                "weight",
            ]
        )
    ]


def test_long_fit_computes_blocks_once_and_unpersists(spark, monkeypatch):
    force_large_table_path(monkeypatch)
    binned = Trainer(make_synthetic_trips(spark, 1000), FEATURES)._binned(None)
    compute_count = spark.sparkContext.accumulator(0)
    instrumented = binning.BinnedRows(
        binned.thresholds,
        binned.blocks.map(lambda block: compute_count.add(1) or block),
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    boosting.boost(
        [ModelSpec.of("gradient_boosting", n_estimators=7, max_depth=1)], instrumented
    )
    assert compute_count.value == binned.blocks.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_fit_persists_rows_only_every_few_trees(spark, monkeypatch):
    force_large_table_path(monkeypatch)
    binned = Trainer(make_synthetic_trips(spark, 1000), FEATURES)._binned(None)
    original_persist = RDD.persist
    persisted_rdds = []
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or original_persist(rdd, level),
    )
    (ensemble,) = boosting.boost(
        [ModelSpec.of("gradient_boosting", n_estimators=17, max_depth=1)], binned
    )
    assert ensemble.getNumTrees == 17
    assert len(persisted_rdds) == len(["targets", "after one tree", "after nine trees"])


@pytest.mark.parametrize(
    ("weight", "trees_per_store"), [("1", 8), ("weight", 3), ("1 + row_id % 3", 3)]
)
def test_residual_persist_interval_does_not_change_predictions(
    spark, monkeypatch, weight, trees_per_store
):
    force_large_table_path(monkeypatch)
    df = make_synthetic_trips(spark, 1000)
    trainer = Trainer(
        df.union(df.limit(300).withColumn("row_id", F.col("row_id") + 1000)),
        FEATURES,
        weight,
    )
    specs = [
        ModelSpec.of(
            "gradient_boosting",
            n_estimators=n_trees,
            max_depth=depth,
            learning_rate=rate,
            min_samples_leaf=8,
        )
        for n_trees, depth, rate in [(4, 8, 0.1), (12, 2, 1.0), (5, 7, 0.3)]
    ]
    monkeypatch.setattr(boosting, "TREES_PER_STORE", 1)
    expected = trainer._boost_binned(specs, None)
    monkeypatch.setattr(boosting, "TREES_PER_STORE", trees_per_store)
    for model, expected_model in zip(
        trainer._boost_binned(specs, None), expected, strict=True
    ):
        np.testing.assert_allclose(
            predict_fares(model, df), predict_fares(expected_model, df), rtol=1e-9
        )

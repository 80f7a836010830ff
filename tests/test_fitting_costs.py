"""Tests for the I/O and storage costs of model training."""

from pathlib import Path

import numpy as np

from farelens.models.specs import ModelSpec
from farelens.models.trainer import Trainer
from tests.test_boosting import make_synthetic_trips

FEATURES = ["miles", "zone", "is_airport"]


def test_neural_network_does_not_checkpoint_features_or_depend_on_partitioning(
    spark, monkeypatch
):
    trips_df = make_synthetic_trips(spark, 5000)
    spec = ModelSpec.of("neural_network", nn_epochs=1)
    original_checkpoint = type(trips_df).checkpoint
    checkpointed_columns = set()
    monkeypatch.setattr(
        type(trips_df),
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    model, repartitioned_model = (
        Trainer(df, FEATURES).fit(spec) for df in (trips_df, trips_df.repartition(3))
    )
    assert checkpointed_columns.isdisjoint(FEATURES)
    np.testing.assert_allclose(
        model.parameters, repartitioned_model.parameters, rtol=1e-9
    )

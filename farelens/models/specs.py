"""Model families and their hyperparameters."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

SEED = 42
MAX_TREE_DEPTH = 30

LINEAR_FAMILIES = ("linear_regression", "ridge", "svm")
TREE_FAMILIES = ("decision_tree", "random_forest", "gradient_boosting")
NETWORK_FAMILY = "neural_network"
DEFAULT_FAMILY = "gradient_boosting"

# Each family's hyperparameters, with the defaults used when a config omits them.
FAMILY_DEFAULTS = {
    "linear_regression": {"fit_intercept": True},
    "ridge": {"alpha": 1.0},
    "svm": {"svm_c": 1.0, "svm_epsilon": 0.1},
    "decision_tree": {"max_depth": 10, "min_samples_leaf": 50, "max_features": "sqrt"},
    "random_forest": {
        "n_estimators": 100,
        "max_depth": MAX_TREE_DEPTH,
        "min_samples_leaf": 50,
        "max_features": "sqrt",
    },
    "gradient_boosting": {
        "n_estimators": 100,
        "max_depth": 5,
        "learning_rate": 0.1,
        "min_samples_leaf": 50,
        "early_stopping": False,
    },
    "neural_network": {
        "nn_hidden_layers": (32,),
        "nn_activation": "relu",
        "nn_epochs": 10,
        "nn_batch_size": 32,
        "nn_learning_rate": 0.01,
        "early_stopping": False,
    },
}
# Optional hyperparameters, included in a spec only when they differ from these defaults.
_OPTIONAL_DEFAULTS = {"gradient_boosting": {"l2_regularization": 0.0}}
_CHOICES = {
    "nn_activation": ("relu", "tanh"),
    "max_features": ("all", "sqrt", "log2", "onethird"),
}
_MAX_VALUES = {"max_depth": MAX_TREE_DEPTH, "learning_rate": 2}
_MAY_BE_ZERO = ("alpha", "svm_epsilon", "l2_regularization")
# Values used when a config sets these hyperparameters to null.
_UNLIMITED = {"max_depth": MAX_TREE_DEPTH, "max_features": "all"}
# Matches a feature count or a fraction in (0, 1].
_MAX_FEATURES_PATTERN = re.compile(r"[1-9][0-9]*|0\.[0-9]*[1-9][0-9]*|1\.0")


def _validate_setting(name: str, value, default):
    """Return `value` cast to the type of `default`, or raise ValueError if it is invalid for this setting."""
    if value is None:
        return _UNLIMITED.get(name, default)
    if value in _CHOICES.get(name, ()) or (
        name == "max_features" and _MAX_FEATURES_PATTERN.fullmatch(str(value))
    ):
        return str(value)
    if isinstance(default, tuple) and isinstance(value, list | tuple):
        return tuple(_validate_setting(name, item, default[0]) for item in value)
    if isinstance(default, bool) and isinstance(value, bool):
        return value
    is_number = type(default) in (int, float) and type(value) in (int, float)
    in_range = (
        is_number
        and math.isfinite(value)
        and 0 <= value <= _MAX_VALUES.get(name, math.inf)
    )
    if (
        in_range
        and type(default)(value) == value
        and (value > 0 or name in _MAY_BE_ZERO)
    ):
        return type(default)(value)
    raise ValueError(f"{value!r} is not a valid {name}")


@dataclass(frozen=True)
class ModelSpec:
    """A model family and its hyperparameters. Settings for other families are ignored and don't affect equality."""

    family: str
    settings: tuple[tuple[str, object], ...]

    @classmethod
    def of(cls, family: str, /, **settings) -> "ModelSpec":
        if not isinstance(family, str) or family not in FAMILY_DEFAULTS:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {', '.join(FAMILY_DEFAULTS)}"
            )
        defaults = FAMILY_DEFAULTS[family]
        params = {
            name: _validate_setting(name, settings.get(name, default), default)
            for name, default in defaults.items()
        }
        for name, default in _OPTIONAL_DEFAULTS.get(family, {}).items():
            if (
                value := _validate_setting(name, settings.get(name), default)
            ) != default:
                params[name] = value
        return cls(family, tuple(params.items()))

    @classmethod
    def from_config(cls, config: Mapping) -> "ModelSpec":
        return cls.of(config.get("model_type"), **config)

    def __getitem__(self, name: str):
        return dict(self.settings)[name]

    @property
    def penalises_leaves(self) -> bool:
        return "l2_regularization" in self.config

    @property
    def config(self) -> dict:
        return {"model_type": self.family, **dict(self.settings)}


# Untuned candidate models, used as baselines for hyperparameter tuning.
CANDIDATES = {
    spec.family: spec
    for spec in (
        ModelSpec.of("linear_regression"),
        ModelSpec.of("decision_tree", max_depth=8, min_samples_leaf=1000),
        ModelSpec.of(
            "random_forest",
            n_estimators=20,
            max_depth=10,
            min_samples_leaf=100,
            max_features="all",
        ),
        ModelSpec.of("gradient_boosting"),
        ModelSpec.of("svm"),
    )
}

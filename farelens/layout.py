"""Workspace-relative paths of the outputs shared between jobs."""

RAW = "raw"

CLEAN_TRAIN = "processed/clean_train"
CLEAN_TEST = "processed/clean_test"
DRIFT_EVAL = "processed/drift_eval"

ZONE_LOOKUP = "lookup/zones.csv"
ZONE_POINTS = "lookup/zone_points"
BOROUGH_CENTROIDS = "lookup/borough_centroids"

BASELINE, ENGINEERED = "baseline", "engineered"

CANDIDATE_MODELS = "models/engineered"
TUNED_MODELS = "models/tuned"
MITIGATED_MODELS = "models/mitigated"
ROLLING_MODELS = "models/rolling"
BEST_CONFIG = f"{TUNED_MODELS}/best_config.json"

TRACKING = "tracking"
# Separate data directory for imported trips and generated predictions.
DATA = "data"


def candidate_models(feature_set: str) -> str:
    return f"models/{feature_set}"


def feature_table(feature_set: str, split: str) -> str:
    return f"features/{feature_set}_{split}"


def scaler_file(feature_set: str) -> str:
    return f"features/{feature_set}_scaler.json"


def report(topic: str, name: str) -> str:
    return f"reports/{topic}/{name}"

"""Prediction error metrics and segment-level error analysis."""

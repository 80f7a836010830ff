"""Drift detection and mitigation for trip data and model performance."""

"""Experiment tracking for runs, metrics and artifacts."""

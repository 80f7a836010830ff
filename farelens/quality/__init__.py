"""Profiling, validating and cleaning raw trips."""

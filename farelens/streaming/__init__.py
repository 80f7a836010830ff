"""Structured Streaming jobs that incrementally update features, monitors and quotes."""

"""Descriptive reports on the cleaned training trips."""

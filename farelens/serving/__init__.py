"""Fare quoting and deployment readiness checks."""

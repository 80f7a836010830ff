"""Train, tune, persist and explain fare models."""

"""Feature engineering for trip data."""

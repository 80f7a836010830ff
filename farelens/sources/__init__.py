"""Input table readers and ingestion of monthly files and the zone lookup."""

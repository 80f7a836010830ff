"""Write and read WARC (ISO 28500) web archives, with record recovery for corrupt files."""

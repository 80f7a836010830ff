"""Text corpus preparation for language model training, from web archives to token files."""

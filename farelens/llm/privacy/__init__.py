"""Handling of plain and obfuscated personally identifiable information (PII) in text."""

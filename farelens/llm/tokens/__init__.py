"""Tokenisation and compressed storage of token IDs."""

"""Preparing text for language-model training: filtering, deduplication, mixing, encoding and sharding."""

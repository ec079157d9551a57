"""Structured Streaming jobs: feed files landing in a folder, and a continuously maintained pair report."""

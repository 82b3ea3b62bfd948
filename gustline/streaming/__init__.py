"""Structured Streaming jobs: the typed feed and the landing folder as streams."""

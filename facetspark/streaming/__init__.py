"""Structured Streaming jobs: continuous catalog sync and request attribution."""

"""Structured Streaming jobs over the recipe change feed."""

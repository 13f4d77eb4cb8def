"""Structured Streaming jobs over the sales change feed."""

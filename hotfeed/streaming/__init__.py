"""Structured Streaming jobs of the feed."""

"""Sinks for the result table."""

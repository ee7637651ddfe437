"""Readers for the feed's tables, its message log and its stream."""

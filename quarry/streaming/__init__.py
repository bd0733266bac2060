"""Structured Streaming jobs over the crawler's item stream."""

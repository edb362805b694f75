"""Structured Streaming jobs over the feed's pages."""

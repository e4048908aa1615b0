"""Structured Streaming jobs over landed pages and the collector's request log."""

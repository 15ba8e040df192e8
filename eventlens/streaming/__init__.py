"""Structured Streaming jobs over the lake and the raw table."""

"""Structured Streaming jobs that update results incrementally as fetches arrive."""

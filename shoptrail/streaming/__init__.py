"""Structured Streaming jobs that update the tables incrementally as events arrive."""

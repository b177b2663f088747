"""Structured Streaming jobs that update results incrementally as events arrive."""

"""Structured Streaming jobs that incrementally update stored tables as their inputs arrive."""

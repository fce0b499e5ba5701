"""Structured Streaming jobs that keep results current as landed pages arrive."""

"""Structured Streaming jobs that incrementally update stored aggregates and raise alerts."""

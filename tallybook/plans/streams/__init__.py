"""Streaming reports that process all available data in a table and return the stored aggregates."""

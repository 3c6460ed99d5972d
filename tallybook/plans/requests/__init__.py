"""Composite reports that run other reports by name with custom arguments."""

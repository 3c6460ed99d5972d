"""Advertising reports."""

"""Readers, writers and the declared schemas of the input tables."""

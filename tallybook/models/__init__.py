"""Analyses based on fitted statistical and machine learning models."""

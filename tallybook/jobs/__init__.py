"""Restartable batch jobs that publish tables or update them incrementally."""

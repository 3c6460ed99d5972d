"""Reports on acquisition channels, landing pages and session behavior."""

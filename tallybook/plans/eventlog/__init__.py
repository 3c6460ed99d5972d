"""Reports that ingest, flatten, reshape and audit the web event log."""

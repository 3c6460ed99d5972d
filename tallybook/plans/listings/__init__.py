"""Reports that rank, impute and summarize listings and timed runs."""

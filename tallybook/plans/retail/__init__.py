"""Reports on a retail chain's transaction lines and loyalty cards."""

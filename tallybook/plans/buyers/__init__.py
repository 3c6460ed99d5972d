"""Buyer reports: rankings, comparisons, lifetime value and forecasts."""

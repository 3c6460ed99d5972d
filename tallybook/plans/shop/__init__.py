"""Shop-level reports: KPI scorecard, revenue, conversion and item funnels."""

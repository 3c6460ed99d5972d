"""Reports on cohorts, retention, onboarding and activity."""

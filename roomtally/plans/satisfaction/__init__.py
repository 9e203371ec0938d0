"""Customer satisfaction (CSAT) score breakdowns and driver analysis."""

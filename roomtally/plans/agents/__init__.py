"""Workload, response time and rating analyses for human agents."""

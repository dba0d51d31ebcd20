"""Batch jobs that audit the trade log, maintain the metric table and serve the dashboard."""

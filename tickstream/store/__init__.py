"""Parquet tables that support idempotent micro-batch writes."""

"""Structured Streaming jobs. Each runs indefinitely, or drains its backlog and stops."""

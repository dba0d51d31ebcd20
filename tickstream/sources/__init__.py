"""Data sources and sinks: tables, logs, files, databases and work directories."""

"""PySpark batch and streaming analytics for market trades and related site activity."""

__version__ = "0.1.0"

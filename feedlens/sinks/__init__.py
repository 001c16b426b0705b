"""Idempotent sinks for text reports and tables: retrying a failed write adds no duplicate rows."""

"""Structured Streaming queries that count each record exactly once, including late-arriving data."""

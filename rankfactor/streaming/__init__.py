"""Incremental (Structured Streaming) forms of the log-monitoring queries."""

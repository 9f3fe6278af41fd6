"""Structured Streaming forms of the scan, reputation and alert jobs."""

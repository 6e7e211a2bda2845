"""Structured Streaming versions of the landing, dedup, scoring and mart jobs."""

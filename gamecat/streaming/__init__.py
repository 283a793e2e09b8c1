"""Structured Streaming versions of the incremental catalogue jobs."""

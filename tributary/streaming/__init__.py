"""Structured Streaming versions of the access-log jobs."""

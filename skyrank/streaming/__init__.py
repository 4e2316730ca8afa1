"""Structured Streaming versions of the delay jobs."""

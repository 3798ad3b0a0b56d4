"""Structured Streaming versions of the landing, fact, audit and metric jobs."""

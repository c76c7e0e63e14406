"""Structured Streaming forms of the jobs, reading topic dumps as file streams."""

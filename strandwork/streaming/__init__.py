"""Structured Streaming jobs that update their results incrementally as input arrives."""

"""Structured Streaming jobs over raw rows arriving as files."""

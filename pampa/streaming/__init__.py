"""Structured Streaming jobs over arriving capture-index and corpus files."""

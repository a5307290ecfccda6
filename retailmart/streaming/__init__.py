"""Structured Streaming jobs over landed files as they arrive."""

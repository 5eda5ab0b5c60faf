"""Structured Streaming jobs over delivered raw lines."""

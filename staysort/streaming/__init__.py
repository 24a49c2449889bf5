"""Structured Streaming jobs over an impression log that arrives as files."""

"""Structured Streaming jobs over ratings arriving as files."""

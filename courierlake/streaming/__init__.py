"""Structured Streaming jobs over the message feeds."""

"""Structured Streaming jobs over arriving raw events."""

"""Structured Streaming jobs over the airline change feeds."""

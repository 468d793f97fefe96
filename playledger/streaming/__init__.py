"""Structured Streaming jobs over the activity log and landed files."""

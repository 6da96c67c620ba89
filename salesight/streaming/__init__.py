"""Structured Streaming jobs over landed sale files."""

"""Structured Streaming jobs over the bronze tables and landing lines."""

"""Structured Streaming jobs over the pin topic, built from the batch transforms."""

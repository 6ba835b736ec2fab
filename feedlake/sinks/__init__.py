"""Retry-safe writers for the topic, the archive and the keyed, wide-column and relational tables."""

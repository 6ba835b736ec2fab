"""Readers: archive objects, topic messages, the relational source and the keyed table."""

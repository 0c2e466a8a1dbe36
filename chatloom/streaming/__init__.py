"""Structured Streaming jobs whose results do not depend on the order in which rows arrive."""

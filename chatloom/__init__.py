"""Batch and streaming Spark jobs over the tables and logs of a group chat service."""

__version__ = "0.1.0"

"""Readers for input tables, and writers for scratch data and published results."""

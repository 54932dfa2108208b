"""Declared table schemas, readers and the stores that jobs append to."""

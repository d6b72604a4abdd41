"""Readers and writers for landed contract files."""

"""Readers for the feeds, the loaded history and the master data."""

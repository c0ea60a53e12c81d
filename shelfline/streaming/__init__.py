"""Structured Streaming jobs that keep lake tables current between nightly runs."""

"""Batch jobs that compose sources, operators and sinks for a set of business dates."""

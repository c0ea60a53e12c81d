"""Shelfline: daily inventory replenishment for a retail chain, on Spark."""

__version__ = "1.0.0"

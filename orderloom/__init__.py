"""Spark order warehouse and monthly customer report for a handicraft marketplace."""

__version__ = "0.1.0"

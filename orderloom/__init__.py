"""Spark jobs that sync, search, report on and back up the tables of an order portal."""

__version__ = "0.1.0"

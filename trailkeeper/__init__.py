"""Replicate, paginate and analyse database audit trails with PySpark."""

__version__ = "0.1.0"

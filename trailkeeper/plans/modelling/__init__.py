"""Approximate aggregations and machine learning models."""

"""Replica repair and retention jobs."""

"""Ingestion from polls, dumps and other schemas."""

"""Replication jobs for each sync policy."""

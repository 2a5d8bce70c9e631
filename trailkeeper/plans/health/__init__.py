"""Source and replication health reports."""

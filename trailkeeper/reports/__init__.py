"""Read-only reports on replication health and audit trail activity."""

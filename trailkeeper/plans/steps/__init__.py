"""Individual replication steps as standalone jobs."""

"""Value lists, lookups and exports for serving requests."""

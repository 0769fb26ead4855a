"""Jobs that modify the catalog. Each ends with a commit, so its changes are applied atomically."""

"""Table definitions and the storage layer that jobs read from and write to."""

"""Change data capture (CDC) derived by comparing the full snapshots written by each batch."""

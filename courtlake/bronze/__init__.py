"""Bronze layer: raw responses stored as immutable snapshots with a checksummed manifest."""

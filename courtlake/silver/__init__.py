"""Silver layer: typed, validated tables upserted by natural key, with a quarantine and an audit log."""

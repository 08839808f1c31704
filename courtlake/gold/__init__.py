"""Facts, dimensions and marts for analysts."""

"""Data quality checks for consistency across layers and with the source."""

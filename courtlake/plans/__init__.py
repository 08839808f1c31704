"""End-to-end pipelines across all warehouse layers."""

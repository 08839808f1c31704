"""A bronze, silver and gold warehouse of basketball box scores, built from Spark jobs."""

__version__ = "0.1.0"

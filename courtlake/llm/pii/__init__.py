"""Replace PII and secrets with realistic surrogates, using only built-in Spark SQL functions."""

"""Spark and environment configuration for the corpus queries and pipeline stages."""

import os
import warnings

from pyspark.sql import SparkSession

SURROGATE_KEY_SETTING = "spark.courtlake.surrogateSecret"
TOKENIZER_FILE = "byte_bpe_50k.json"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates, and warn if it is unset.

    Without a key, anyone can check a guessed original value against its surrogate.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        warnings.warn(
            f"set {SURROGATE_KEY_SETTING} before releasing scrubbed texts", stacklevel=2
        )
    return key


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

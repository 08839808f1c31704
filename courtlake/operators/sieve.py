"""Bloom filtering to separate rows that cannot match a join, without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words (one per row) in the filter, regardless of the key count.
WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a scan into rows that may match ``keys`` and rows that definitely do not.

    The keys are broadcast as a Bloom filter. False positives increase as it fills, so the first
    result still needs an exact match. Rows with the same key always end up in the same result.
    """
    dtypes = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in keys.columns)})"
    word_index_sql = f"pmod({hash_sql}, {WORDS}) AS _word"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (32, 40, 48)
    )
    bloom_filter = keys.groupBy(F.expr(word_index_sql)).agg(
        F.expr(f"bit_or({mask_sql}) AS _bits")
    )
    probed = df.selectExpr("*", word_index_sql).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr(f"(({mask_sql}) & ~nvl(_bits, 0L)) = 0")
    return (
        probed.filter(may_match).select(df.columns),
        probed.filter(~may_match).select(df.columns),
    )

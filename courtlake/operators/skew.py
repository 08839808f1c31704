"""Hot key detection and skew-aware joins."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from courtlake.operators.evaluation import estimate_size_bytes
from courtlake.session import get_shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.courtlake.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000
# A table fits in one task if its stored size is at most this times the minimum block row count.
UNPROBED_BYTES_PER_ROW = 200
MAX_SPLIT_POINTS = 10_000
MIN_SAMPLES_PER_BLOCK = 32
# Blocks are hash-partitioned, so they must be small enough for several to share a partition.
BLOCKS_PER_PARTITION = 8

TASK_ROWS_SETTING = "spark.courtlake.taskRows"
DEFAULT_TASK_ROWS = 500_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys and the split points that divide each into consecutive blocks.

    ``borders`` is a sorted array with two boundaries per split point: the start of the overlap
    with the next block, and the start of that block. There are at most ``MAX_SPLIT_POINTS`` split
    points regardless of table size, so they are passed to tasks as a literal.
    """

    keys: Sequence[str]
    order: Sequence[str]
    borders: Column
    cuts_by_key_hash: Counter

    @property
    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.cuts_by_key_hash)
        return F.expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")

    @property
    def borders_passed(self) -> Column:
        """The number of boundaries at or before the row, by binary search; null for non-hot keys.

        Half of this count is the row's block index. It is odd in the overlap with the next block.
        """
        sort_key = F.struct(*self.keys, *self.order)
        num_bits = (2 * self.cuts_by_key_hash.total()).bit_length()
        steps = F.lit([1 << bit for bit in reversed(range(num_bits))])

        def advance_search(offset: Column, step: Column) -> Column:
            boundary_reached = F.get(self.borders, offset + step - 1) <= sort_key
            return F.when(boundary_reached, offset + step).otherwise(offset)

        return F.when(self.is_hot, F.aggregate(steps, F.lit(0), advance_search))

    @property
    def salt(self) -> Column:
        """A salt that spreads a hot key's rows over as many buckets as the key has blocks."""
        return F.pmod(F.hash(*self.order), self._shares)

    @property
    def every_salt(self) -> Column:
        """An explode expression that replicates a row once for each salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self._shares - 1))

    @property
    def _shares(self) -> Column:
        bucket_counts = ", ".join(
            f"{key_hash}L, {splits + 1}"
            for key_hash, splits in self.cuts_by_key_hash.items()
        )
        return F.when(
            self.is_hot, F.expr(f"map({bucket_counts})")[F.xxhash64(*self.keys)]
        ).otherwise(1)


def is_large(rows: DataFrame) -> bool:
    """Check whether a scan may be too large for one task, without triggering a Spark job."""
    return estimate_size_bytes(rows) > UNPROBED_BYTES_PER_ROW * _min_block_rows(rows)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to sort a scan or materialized result in memory."""
    if not is_large(rows):
        return 1
    rows_per_task = int(
        rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return rows.count() // rows_per_task + 1


def dealt(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by key into at least ``tasks`` partitions. For one task, leave it to Spark."""
    if tasks == 1:
        return rows
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _min_block_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], overlap: int = 0
) -> HotKeys | None:
    """Find keys with more rows than fit in one block, or return None if there are none.

    Boundaries come from a bounded sample, which affects only how work is partitioned. An overlap
    spans ``overlap`` sampled rows, so it contains at least that many rows of the full table.
    Large inputs are read twice, so ``rows`` should be a scan or a materialized result.
    """
    if not is_large(rows):
        return None
    spark = rows.sparkSession
    min_block_rows = _min_block_rows(rows)
    total_rows = rows.count()
    samples_per_block = max(MIN_SAMPLES_PER_BLOCK, 16 * overlap)
    target_block_rows = total_rows // min(
        BLOCKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SPLIT_POINTS
    )
    block_rows = max(min_block_rows, target_block_rows, samples_per_block)
    if total_rows <= block_rows:
        return None

    sort_keys_df = rows.select(*keys, *order)
    window = Window.partitionBy(*keys).orderBy(*order)
    sort_key_json = F.to_json(F.struct(*keys, *order), _LOSSLESS_JSON_OPTIONS)
    split_points = (
        sort_keys_df.sample(fraction=samples_per_block / block_rows, seed=0)
        .withColumn("_before", F.row_number().over(window) - 1)
        .withColumn(
            "_borders",
            F.concat_ws(",", F.lag(sort_key_json, overlap).over(window), sort_key_json),
        )
        .filter(f"_before > 0 AND _before % {samples_per_block} = 0")
        .orderBy(*keys, *order)
        .limit(MAX_SPLIT_POINTS)
        .select(F.xxhash64(*keys), "_borders")
        .collect()
    )
    if not split_points:
        return None
    key_hashes, boundaries = zip(*split_points)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"),
        ArrayType(sort_keys_df.schema),
        _LOSSLESS_JSON_OPTIONS,
    )
    return HotKeys(keys, order, boundary_array, Counter(key_hashes))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to spread them over tasks."""
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    replicated_df = lookup_df.withColumn("_salt", hot_keys.every_salt)
    return (
        rows.withColumn("_salt", hot_keys.salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets Spark split skewed partitions.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    An aggregate on the join key would reuse its partitioning, so a rebalance forces a new shuffle.
    """
    return rows.join(summary_df.hint("rebalance"), keys, how)

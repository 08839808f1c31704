"""Exact ordered window functions over skewed keys.

A standard window sends all rows of a key to one task. ``Timeline`` splits hot keys into consecutive
blocks that are sorted and scanned in parallel. Each block receives only what it needs from the
others: the trailing rows of the previous block, or one aggregate per block. Without hot keys it
falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtlake.operators.skew import (
    HotKeys,
    dealt,
    find_hot_keys,
    salted_join,
    estimate_task_count,
)

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. The key and order columns must uniquely identify a row."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None
    tasks: int = 1

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> "Timeline":
        """Create a timeline from a scan or materialized result, eagerly detecting hot keys.

        ``reach`` is the maximum number of preceding rows that ``look_back`` will need.
        """
        return cls(
            df,
            keys,
            order,
            find_hot_keys(df, keys, order, reach),
            estimate_task_count(df),
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_block")

    def only_keys_in(self, lookup_df: DataFrame) -> "Timeline":
        """Inner join to ``lookup_df`` on the key columns, adding its other columns."""
        return replace(
            self, frame=salted_join(self.frame, lookup_df, self.keys, self.hot), tasks=1
        )

    def look_back(
        self, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "Timeline":
        """Add window columns that use at most ``reach`` preceding rows and no following rows."""
        if not self.hot:
            df = dealt(self.frame, self._partition, self.tasks)
            return replace(self, frame=df.withColumns(build_columns(self._window)))
        df = (
            self.frame.withColumn("_passed", self.hot.borders_passed)
            .withColumn(
                "_lent", F.expr("explode(if(_passed % 2 = 1, array(0, 1), array(0)))")
            )
            .withColumn("_block", F.shiftright("_passed", 1) + F.col("_lent"))
            .transform(dealt, self._partition, self.tasks)
            .withColumns(build_columns(self._window))
        )
        return replace(self, frame=df.filter("_lent = 0").drop("_passed", "_lent"))

    def running_sum(self, **values: Column) -> "Timeline":
        """Add cumulative sums of non-null values per key, including the current row."""
        return self._running(
            values,
            F.sum,
            lambda prior_sum, block_sum: F.zeroifnull(prior_sum) + block_sum,
        )

    def running_max(self, **values: Column) -> "Timeline":
        """Add cumulative maximums of non-null values per key, including the current row."""
        return self._running(values, F.max, F.greatest)

    def total(self, **values: Column) -> "Timeline":
        """Add the sums of values over all rows of the key."""
        return self._across_blocks(
            values, F.sum, F.coalesce, own_end=_END, carried_end=_END
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, "_block"] if self.hot else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def _running(
        self, values: dict[str, Column], agg_fn: Callable, merge_fn: Callable
    ) -> "Timeline":
        return self._across_blocks(values, agg_fn, merge_fn, own_end=0, carried_end=-1)

    def _across_blocks(
        self,
        values: dict[str, Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
        own_end: int,
        carried_end: int,
    ) -> "Timeline":
        """Aggregate within each block, then merge in the partial aggregates across blocks.

        The window frame ends at ``own_end`` within a block and at ``carried_end`` across blocks.
        """
        local_window = self._window.rowsBetween(_START, own_end)
        local_aggs = {
            name: agg_fn(value).over(local_window) for name, value in values.items()
        }
        if not self.hot:
            return replace(self, frame=self.frame.withColumns(local_aggs))

        df = self.frame
        if "_block" not in df.columns:
            df = df.withColumn("_block", F.shiftright(self.hot.borders_passed, 1))
        cross_block_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(_START, carried_end)
        )
        cross_block_aggs = [
            agg_fn(F.col(name)).over(cross_block_window).alias(name) for name in values
        ]
        cross_block_df = (
            df.filter(self.hot.is_hot)
            .groupBy(*self._partition)
            .agg(*[agg_fn(value).alias(name) for name, value in values.items()])
            .select(*self._partition, F.struct(*cross_block_aggs).alias("_carried"))
        )
        # Safe to broadcast: one row per hot key block, so at most 2 * MAX_SPLIT_POINTS rows.
        joined_df = df.withColumns(local_aggs).join(
            F.broadcast(cross_block_df), self._partition, "left"
        )
        merged_aggs = {
            name: merge_fn(F.col(f"_carried.{name}"), F.col(name)) for name in values
        }
        return replace(self, frame=joined_df.withColumns(merged_aggs).drop("_carried"))

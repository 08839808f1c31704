"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed from the root to a shard. At each level, every child gets an exponentially
distributed score from a hash of the row's key and the child's name, with its weight as the rate,
and the lowest score is selected (Weil et al., "CRUSH", 2006, with weighted rendezvous scores). A
child's score does not depend on its siblings, so rows never move between two subtrees whose weights
are unchanged.
"""

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.corpus import deterministic_uniform
from courtlake.llm.layout import materialize, join_lookup, with_random_values
from courtlake.session import get_shuffle_partitions

_CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<name: string, weight: double, number: int>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. It receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if not self.shards or not all(
            0 < shard.weight < math.inf for shard in self.shards
        ):
            raise ValueError(
                "a tree needs at least one shard, and every shard a positive weight"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        shards_per_region = racks_per_region * shards_per_rack
        return cls(
            tuple(
                Shard(
                    number,
                    f"region-{number // shards_per_region}",
                    f"rack-{number // shards_per_rack}",
                )
                for number in range(regions * shards_per_region)
            )
        )

    def grown(
        self, region: str | None = None, rack: str = "", weight: float = 1.0
    ) -> "ShardTree":
        """Return a copy of the tree with one more shard.

        By default the shard gets its own region, so rows only move to the new shard, however many
        times the tree is extended. Adding it to an existing region increases that region's weight,
        and some of the rows reassigned to the region go to its other shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        new_shard = Shard(
            number, f"extension-{number}" if region is None else region, rack, weight
        )
        return ShardTree((*self.shards, new_shard))

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key. Equal keys, including nulls, map to the same shard."""
        node = F.lit(0)
        for level in self._levels():
            children = F.from_json(
                F.lit(json.dumps(level)), _CHILDREN_BY_PARENT_SCHEMA
            )[node]
            node = F.array_min(
                F.transform(children, lambda child: _rendezvous_score(key, child))
            )["number"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Group each level's nodes by parent. An inner node's number is its index in its level."""
        paths = sorted(((s.region, s.rack, s.number), s.weight) for s in self.shards)
        levels = []
        for depth in (1, 2, 3):
            weights = defaultdict(float)
            children = defaultdict(list)
            for path, weight in paths:
                weights[path[:depth]] += weight
            for index, (path, weight) in enumerate(weights.items()):
                number = path[-1] if depth == 3 else index
                child = {"name": json.dumps(path), "weight": weight, "number": number}
                children[path[:-1]].append(child)
            levels.append(list(children.values()))
        return levels


def _rendezvous_score(key: Column | str, child: Column) -> Column:
    score = -F.log1p(-deterministic_uniform(key, child["name"])) / child["weight"]
    return F.struct(score.alias("time"), child["number"].alias("number"))


def assign_shards(documents: DataFrame, tree: ShardTree, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's shuffled position in its shard, contiguous from 0.

    Each shard is split into range buckets (``stretch``) that are numbered by separate tasks, so no
    task has to hold a whole shard.

    Only ``doc_id`` is read, so null, empty and long texts have no effect. Rows with equal or null
    ids share a shard and get distinct slots. Existing ``shard`` and ``slot`` columns are replaced;
    other columns pass through. Empty input returns an empty DataFrame.
    """
    sharded = documents.withColumn(
        "shard", tree.shard_of(F.col("doc_id").cast("bigint"))
    )
    bucket = F.floor(F.col("draw") * get_shuffle_partitions(documents.sparkSession))
    bucketed = with_random_values(sharded, seed).select(
        "*", "row.shard", bucket.alias("stretch")
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    bucket_sizes = bucketed.groupBy("shard", "stretch").count()
    offsets = bucket_sizes.select(
        "shard", "stretch", (running_total - F.col("count")).alias("first_slot")
    )
    with_offsets = join_lookup(
        bucketed,
        materialize(offsets, "first-slots"),
        ["shard", "stretch"],
        "inner",
        ["serial"],
    )

    bucket_window = Window.partitionBy("shard", "stretch").orderBy("draw", "serial")
    slot = F.col("first_slot") + F.row_number().over(bucket_window) - 1
    return with_offsets.select(
        F.col("row").withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a sorted slot range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

"""Test key distribution, rebalancing and slot assignment in the weighted hash tree."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courtlake.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import collect_multiset

TREE = ShardTree.uniform(regions=3, racks_per_region=2, shards_per_rack=2)
NUM_KEYS = 60_000


def count_shard_moves(
    spark, before: ShardTree, after: ShardTree
) -> dict[tuple[int, int], int]:
    counts = (
        spark.range(NUM_KEYS)
        .groupBy(before.shard_of("id"), after.shard_of("id"))
        .count()
    )
    return {
        (old, new): num_rows for old, new, num_rows in counts.collect() if old != new
    }


def assert_contiguous_slots(assignments: Counter) -> None:
    sizes = Counter(shard for shard, _ in assignments.elements())
    assert assignments == Counter(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        (Shard(4, "a", "x", 1), Shard(7, "a", "y", 2), Shard(0, "b", "x", 5))
    )
    sizes = dict(spark.range(NUM_KEYS).groupBy(tree.shard_of("id")).count().collect())
    assert sizes == pytest.approx(
        {4: NUM_KEYS / 8, 7: NUM_KEYS / 4, 0: NUM_KEYS * 5 / 8}, rel=0.04
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    for tree in (TREE, TREE.grown()):
        moves = count_shard_moves(spark, tree, tree.grown())
        assert {new for _, new in moves} == {len(tree.shards)}
        assert sum(moves.values()) == pytest.approx(
            NUM_KEYS / (len(tree.shards) + 1), rel=0.05
        )


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_tree = ShardTree((replace(TREE.shards[0], weight=3), *TREE.shards[1:]))
    for old, new in count_shard_moves(spark, TREE, reweighted_tree):
        target_subtree_size = 4 if old >= 4 else 2 if old >= 2 else 1
        assert new < target_subtree_size


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "x", 0),), (Shard(0, "a", "x"),) * 2]
)
def test_rejects_invalid_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_write_preserves_edge_case_rows_with_contiguous_slots(
    spark, odd_documents, tmp_path
):
    write_shards(
        assign_shards(odd_documents.withColumn("slot", F.lit("x")), TREE),
        f"{tmp_path}/s",
    )
    written = spark.read.parquet(f"{tmp_path}/s")
    assert collect_multiset(written.drop("shard", "slot")) == collect_multiset(
        odd_documents
    )
    assert_contiguous_slots(collect_multiset(written, "shard", "slot"))


def test_slots_are_contiguous_with_hot_key(table, as_if_huge):
    documents = table([(max(n, 1000), None) for n in range(3000)])
    assert_contiguous_slots(
        collect_multiset(assign_shards(documents, TREE), "shard", "slot")
    )


def test_slots_are_independent_of_partitioning(table, configure):
    documents = table([(n, None) for n in range(500)])
    before = collect_multiset(assign_shards(documents, TREE))
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_multiset(assign_shards(documents.repartition(4), TREE)) == before


def test_empty_table(table):
    assert assign_shards(table([]), TREE).isEmpty()

"""Test that operators return exact results while splitting hot keys across tasks."""

import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtlake.operators.counting import with_surrogate_ids
from courtlake.operators.neighbours import nearest_neighbours
from courtlake.operators.ranking import exact_median, with_rank
from courtlake.operators.skew import find_hot_keys, salted_join
from courtlake.operators.timeline import Timeline
from courtlake.sources.scratch import materialize, new_scratch_path
from tests.support import assert_same_rows, column, collect_records

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Generate events a microsecond apart with many tied values. Two hot keys each hold about a third."""
    rng = random.Random(1)
    return [
        {
            "key": rng.choice(["hot", 'also "hot"', f"rare {rng.randrange(200)}"]),
            "at": datetime(2026, 1, 1) + timedelta(microseconds=n),
            "value": rng.choice([None, 0, 0, 0, rng.randrange(-50, 50 + n)]),
        }
        for n in range(NUM_ROWS)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    shuffled = random.Random(2).sample(events, NUM_ROWS)
    return materialize(
        spark.createDataFrame(shuffled, "key string, at timestamp_ntz, value int")
    )


def group_by_key(events: list[dict]) -> dict[str, list[dict]]:
    groups = {}
    for event in events:
        groups.setdefault(event["key"], []).append(event)
    return groups


def test_finds_no_hot_keys_in_unskewed_data(frame, small_blocks):
    assert find_hot_keys(frame.filter("key LIKE 'rare%'"), ["key"], ["at"]) is None


@pytest.mark.parametrize("reach", [1, 10])
def test_split_windows_match_unsplit_windows(frame, events, small_blocks, reach):
    def build_lookback_columns(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-reach, -1)),
            "place_in_task": F.row_number().over(window),
        }

    timeline = (
        Timeline.of(frame, ["key"], ["at"], reach)
        .look_back(build_lookback_columns)
        .running_sum(number=F.lit(1))
        .running_max(best=F.col("value"))
        .total(size=F.lit(1))
    )
    actual = collect_records(timeline.rows)
    assert max(row.pop("place_in_task") for row in actual) < NUM_ROWS / 20

    expected = []
    for group in group_by_key(events).values():
        values = [event["value"] for event in group]
        for n, event in enumerate(group):
            lookback_values = [
                value for value in values[max(n - reach, 0) : n] if value is not None
            ]
            running_max = max(
                (value for value in values[: n + 1] if value is not None), default=None
            )
            aggregates = {"number": n + 1, "best": running_max, "size": len(group)}
            expected.append(
                {
                    **event,
                    "recent": sum(lookback_values) if lookback_values else None,
                    **aggregates,
                }
            )
    assert_same_rows(actual, expected)


def test_ties_share_a_rank_across_blocks(frame, events, small_blocks):
    non_null_events = [event for event in events if event["value"] is not None]
    sorted_values = {
        key: sorted(e["value"] for e in group)
        for key, group in group_by_key(non_null_events).items()
    }
    ranks = with_rank(
        frame.filter("value IS NOT NULL"), ["key"], "value", identity="at"
    )
    assert ranks.hot
    expected = [
        {**row, "rank": sorted_values[row["key"]].index(row["value"]) + 1}
        for row in non_null_events
    ]
    assert_same_rows(
        collect_records(ranks.rows.select(*frame.columns, "rank")), expected
    )

    medians_df = exact_median(frame, ["key"], "value", identity="at")
    assert dict(medians_df.collect()) == {
        key: statistics.median(sorted_values[key]) for key in sorted_values
    }


def test_salted_join_distributes_hot_keys_and_preserves_rows(
    frame, events, small_blocks, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = frame.select("key", F.upper("key").alias("name")).distinct()
    joined_df = salted_join(
        frame, lookup_df, ["key"], find_hot_keys(frame, ["key"], ["at"])
    )
    assert_same_rows(
        collect_records(joined_df),
        [{**event, "name": event["key"].upper()} for event in events],
    )
    assert (
        max(column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < NUM_ROWS / 4
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(frame):
    first, second = (
        collect_records(with_surrogate_ids(frame.repartition(n), "id", ["at"]))
        for n in (2, 5)
    )
    assert_same_rows(first, second)
    assert len({row["id"] for row in first if row["id"] > 0}) == NUM_ROWS


@pytest.mark.parametrize("size", [1, 4, 900])
def test_nearest_neighbours_match_brute_force(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 3)).round(1)
    vectors[::3] = 0.5
    points_df = spark.createDataFrame(
        pa.table({"id": range(size), "vector": vectors.tolist()})
    )
    actual_df = nearest_neighbours(materialize(points_df), count=5, cell_rows=40)

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    expected = [
        {
            "id": point_id,
            "place": rank,
            "neighbour": neighbour_id,
            "distance": float(distance),
        }
        for point_id in range(size)
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (distances[point_id, neighbour_id], neighbour_id)
                for neighbour_id in range(size)
                if neighbour_id != point_id
            )[:5],
            1,
        )
    ]
    assert_same_rows(collect_records(actual_df), expected)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert second.startswith(checkpoint_dir)

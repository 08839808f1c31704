"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance nearly match on at least one segment (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each segment therefore has a hash
table, a lookup probes a small Hamming ball around the segment's value, and the candidates are
verified on all 64 bits. The search is exact: no matches are missed and candidates are not capped.
"""

from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edge_batches,
)
from courtlake.llm.corpus import document_key, text_or_empty
from courtlake.llm.layout import materialize, join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# A hash bucket with more fingerprints than this is split into tiles of about this size.
TILE_SIZE = 512

_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_KEY = ["segment", "value"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    votes = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``document`` (see ``corpus.document_key``) and ``fingerprint`` for each row."""

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary"))
    return documents.select(
        document_key().alias("document"), fingerprint_col.alias("fingerprint")
    )


def plan_segments(num_segments: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Return each indexed segment's bit mask and the XOR masks that enumerate its Hamming ball.

    The sum of ``radius + 1`` over the segments is ``max_distance + 1``, so by the pigeonhole
    principle, two fingerprints outside each other's ball in every segment exceed ``max_distance``.
    All masks are signed integers.
    """
    plan = []
    for segment in range(min(num_segments, max_distance + 1)):
        bits = [
            1 << bit if bit < 63 else -(1 << 63)
            for bit in range(segment, 64, num_segments)
        ]
        radius = (max_distance - segment) // num_segments
        xor_masks = [
            sum(flipped)
            for size in range(radius + 1)
            for flipped in combinations(bits, size)
        ]
        plan.append((sum(bits), xor_masks))
    return plan


def choose_segment_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose three segments, or two once bucket collisions cost more than larger Hamming balls.

    Shorter segments only suit a few thousand fingerprints, so they are used only when the search
    radius would otherwise exceed 3.
    """

    def estimate_cost(num_segments: int) -> float:
        plan = plan_segments(num_segments, max_distance)
        return sum(
            len(xor_masks) * (1 + num_fingerprints / 2 ** (64 / num_segments))
            for _, xor_masks in plan
        )

    return min(
        (max(num_segments, max_distance // 4 + 1) for num_segments in (3, 2)),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all near-duplicate pairs.

    Expects distinct ``fingerprint`` values. Each task compares two tiles at a time and contracts
    its matches to star graphs, so neither task size nor edge count grows quadratically with the
    size of a near-duplicate cluster.
    """
    plan = plan_segments(
        num_segments or choose_segment_count(fingerprints.count(), max_distance),
        max_distance,
    )
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask, _ in plan)
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias(*_BUCKET_KEY)
    )
    tile_counts = entries.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    hot_buckets = materialize(tile_counts.filter("tiles > 1"), "crowded-buckets")
    num_tiles = F.coalesce("tiles", F.lit(1))

    segment_tables = materialize(
        join_lookup(entries, hot_buckets, _BUCKET_KEY, "left", ["fingerprint"])
        .groupBy(
            *_BUCKET_KEY, F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("stored")),
        "segment-tables",
    )
    xor_masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in xor_masks)})" for _, xor_masks in plan
    )
    probes = (
        segment_tables.toDF("segment", "own_value", "own_tile", "asking")
        .withColumn("flip", F.expr(f"explode(array({xor_masks_sql})[segment])"))
        .withColumn("value", F.expr("own_value ^ flip"))
        .filter("value <= own_value")
    )
    matched_tiles = (
        join_lookup(probes, hot_buckets, _BUCKET_KEY, "left", ["own_value", "own_tile"])
        .withColumn(
            "last_tile",
            F.when(F.expr("flip = 0"), F.col("own_tile")).otherwise(num_tiles - 1),
        )
        .select(
            *_BUCKET_KEY, F.expr("explode(sequence(0L, last_tile)) AS tile"), "asking"
        )
        .join(segment_tables, [*_BUCKET_KEY, "tile"])
        .filter(_any_within_distance(F.col("asking"), F.col("stored"), max_distance))
    )

    def find_matching_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for queries, candidates in zip(
                *(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            ):
                distances = np.bitwise_count(
                    (queries[:, None] ^ candidates).view(np.uint64)
                )
                query_indices, candidate_indices = np.nonzero(distances <= max_distance)
                yield np.stack([queries[query_indices], candidates[candidate_indices]])

    tile_pairs = matched_tiles.select("asking", "stored")
    return tile_pairs.mapInArrow(
        lambda batches: contract_edge_batches(find_matching_pairs(batches)), EDGE_SCHEMA
    )


def _any_within_distance(left: Column, right: Column, max_distance: int) -> Column:
    def is_within_distance(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y)).between(1, max_distance)

    return F.exists(left, lambda x: F.exists(right, lambda y: is_within_distance(x, y)))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    For each row, returns ``document``, ``fingerprint``, ``first`` (the group's canonical document,
    the one with the lowest id) and ``copies`` (the canonical document's row count, 0 for others).

    Null and empty texts have fingerprint zero and are matched like any other; long texts are not
    truncated. Null ids sort last, and the text hash breaks ties between equal ids. Duplicate rows
    each produce an output row. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    copy_counts = fingerprints.groupBy("document", "fingerprint").agg(
        F.count("*").alias("copies")
    )
    sort_key = F.struct(
        F.isnull("document.doc_id").alias("unnamed"), "document", "copies"
    )
    distinct = materialize(
        copy_counts.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), F.sum("copies").alias("rows")
        ),
        "distinct-fingerprints",
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = join_lookup(distinct, roots, ["fingerprint"], "left", ["rows"])
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("best").alias("best"), F.sum("rows").alias("rows")
    )
    duplicate_groups = materialize(
        groups.filter("rows > 1").select("root", "best"), "groups"
    )
    members = join_lookup(
        with_roots.drop("best", "rows"),
        duplicate_groups,
        ["root"],
        "inner",
        ["fingerprint"],
    )

    grouped = join_lookup(
        fingerprints,
        materialize(members, "members"),
        ["fingerprint"],
        "left",
        ["document"],
    )
    canonical = F.coalesce("best.document", "document")
    canonical_copies = F.when(
        canonical == F.col("document"), F.coalesce("best.copies", F.lit(1))
    )
    return grouped.select(
        "document",
        "fingerprint",
        canonical.alias("first"),
        canonical_copies.otherwise(0).alias("copies"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, with all its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.filter("copies != 1").select("document", "copies").distinct(), "special"
    )
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated = join_lookup(keyed, duplicate_keys, ["document"], "left_anti")
    exact_duplicate_keys = duplicate_keys.filter("copies > 1")
    if not exact_duplicate_keys.isEmpty():
        exact_duplicates = join_lookup(
            keyed, exact_duplicate_keys, ["document"], "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["document"]))
    return deduplicated.select("row.*")

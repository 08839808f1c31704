"""Document fingerprinting with spot signatures (Theobald et al., "SpotSigs", 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Anchors are
frequent in prose and rare in menus and banners, so a document's signature set represents its main
content rather than page boilerplate. Sets are compared by Jaccard similarity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.components import connected_components
from courtlake.llm.corpus import text_or_empty
from courtlake.llm.layout import materialize, join_lookup
from courtlake.llm.words import (
    COMMON_WORDS,
    Words,
    bounded_batches,
    extend_hashes,
    hash_words,
    split_words,
)
from courtlake.operators.skew import find_hot_keys, salted_join

CHAIN_LENGTH = 3
SPOT_DISTANCE = 1
THRESHOLD = 0.8

# Loosens every pruning bound so that floating-point error cannot discard a true match.
_EPSILON = 1e-9
_POSTING_LIST_KEY = ["signature", "partition"]


def extract_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the sorted, distinct signatures of the full text as 64-bit hashes.

    A chain takes every ``distance``-th content word after the anchor and is truncated at the end of
    the text. The first word is also an anchor, as is every word in a text without stop words, so
    only null, empty and wordless texts have no signatures. Case and punctuation are ignored.
    """
    anchor_hashes = hash_words(anchors)
    stop_word_hashes = hash_words([*anchors, *COMMON_WORDS])

    def compute_signatures(words: Words) -> list[np.ndarray]:
        hashes = words.hashes()
        text_indices = words.owners()
        is_anchor = np.isin(words.vocabulary, anchor_hashes)[words.codes]
        has_anchors = (
            np.bincount(text_indices[is_anchor], minlength=len(words.offsets)) > 0
        )
        starts = np.flatnonzero(
            is_anchor
            | ~has_anchors[text_indices]
            | (np.diff(text_indices, prepend=-1) > 0)
        )

        is_content = ~np.isin(words.vocabulary, stop_word_hashes)[words.codes]
        content_positions = np.append(np.flatnonzero(is_content), len(hashes))
        content_offsets = np.cumsum(is_content)[starts]
        text_ends = words.offsets[text_indices[starts] + 1]
        chains = hashes[starts]
        for step in range(1, chain_length + 1):
            positions = content_positions.take(
                content_offsets + step * distance - 1, mode="clip"
            )
            in_bounds = positions < text_ends
            chains[in_bounds] = extend_hashes(
                chains[in_bounds], hashes[positions[in_bounds]]
            )
        chains_by_text = np.split(
            chains.view(np.int64), np.searchsorted(starts, words.offsets[1:-1])
        )
        return [
            np.unique(text_chains, return_counts=True)[0]
            for text_chains in chains_by_text
        ]

    @F.arrow_udf("array<bigint>")
    def signatures_udf(texts: pa.Array) -> pa.Array:
        batches = bounded_batches([pa.record_batch({"text": texts})])
        signature_sets = [
            s
            for batch in batches
            for s in compute_signatures(split_words(batch["text"]))
        ]
        return pa.array(signature_sets, pa.list_(pa.int64()))

    return signatures_udf(F.coalesce(text, F.lit("")))


def fingerprint(signature_set: Column) -> Column:
    """Format a signature set as a string of space-separated hexadecimal hashes."""
    return F.array_join(
        F.transform(signature_set, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty.

    Short-circuits to 0 when the set sizes alone show that the similarity is below ``threshold``.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    overlap = F.size(F.array_intersect(left, right))
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size < threshold * max_size - _EPSILON, 0.0)
        .otherwise(overlap / (min_size + max_size - overlap))
    )


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the lowest id in the document's near-duplicate cluster.

    Clusters are the exact connected components of the pairs with a ``jaccard_similarity`` of at
    least ``threshold``. Identical sets are deduplicated before the search. Candidates come from an
    inverted index keyed by signature and set-size partition. Each posting list is first compared
    with a single leader, which merges large groups of near duplicates in linear time; after that,
    only members of different clusters need comparing.

    Texts without signatures, such as null and empty ones, form one cluster. Duplicate rows and ids
    each produce an output row, and ``class_id`` is null only if every id in the cluster is null.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_signatures = documents.select(
        "doc_id", extract_signatures(text_or_empty()).alias("set")
    )
    doc_signatures = materialize(
        doc_signatures.withColumn("node", F.xxhash64("set")), "signatures"
    )
    distinct = doc_signatures.groupBy("node").agg(F.first("set").alias("set"))
    signature_sets = materialize(distinct, "signature-sets")
    postings = _build_prefix_postings(signature_sets, threshold)

    member = F.struct("node", "size", "rest")
    leader = F.min_by(member, F.xxhash64("signature", "node")).alias("other")
    leaders = materialize(postings.groupBy(*_POSTING_LIST_KEY).agg(leader), "leaders")
    leader_pairs = join_lookup(postings, leaders, _POSTING_LIST_KEY, "inner", ["node"])
    leader_edges = _verify_candidates(leader_pairs, signature_sets, threshold)

    clustered = materialize(_with_roots(postings, leader_edges), "classed-postings")
    cluster_sizes = clustered.groupBy(*_POSTING_LIST_KEY, "root").count()
    largest_cluster = F.max_by("root", F.struct("count", "root")).alias("largest")
    list_stats = cluster_sizes.groupBy(*_POSTING_LIST_KEY).agg(
        largest_cluster, F.count("*").alias("classes")
    )
    members = join_lookup(
        clustered,
        materialize(list_stats.filter("classes > 1"), "mixed"),
        _POSTING_LIST_KEY,
        "inner",
        ["node"],
    )
    minority_members = members.filter("root != largest").select(
        *_POSTING_LIST_KEY, member.alias("other"), F.col("root").alias("other_root")
    )
    candidates = salted_join(
        members,
        minority_members,
        _POSTING_LIST_KEY,
        find_hot_keys(clustered, _POSTING_LIST_KEY, ["node"]),
    )
    cross_cluster_pairs = candidates.filter("root = largest OR root < other_root")
    edges = leader_edges.union(
        _verify_candidates(cross_cluster_pairs, signature_sets, threshold)
    )

    doc_roots = materialize(_with_roots(doc_signatures.drop("set"), edges), "rooted")
    cluster_ids = materialize(
        doc_roots.groupBy("root").agg(F.min("doc_id").alias("class_id")), "class-names"
    )
    return join_lookup(doc_roots, cluster_ids, ["root"], "inner", ["doc_id"]).select(
        "doc_id", "class_id"
    )


def _build_prefix_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build the inverted index for prefix filtering.

    Each set is indexed under enough of its rarest signatures that any similar set must share one.
    ``rest`` is the suffix length, including the indexed signature. Size partitions are wide enough
    that similar sets fall in the same or adjacent partitions; a set is indexed in its own partition
    and in that of the smallest set it can match.
    """
    entries = signature_sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    shared_signatures = materialize(
        entries.groupBy("signature").count().filter("count > 1"), "shared-signatures"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    min_overlap = F.ceil(F.col("size") * threshold - _EPSILON)
    log_width = -math.log(threshold) + 1e3 * _EPSILON
    partitions = (
        F.floor(F.log(length) / log_width) for length in (F.col("size"), min_overlap)
    )
    postings = (
        join_lookup(entries, shared_signatures, ["signature"], "inner", ["node"])
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(F.col("rest") >= min_overlap)
        .withColumn("partition", F.explode(F.array_distinct(F.array(*partitions))))
    )
    return materialize(postings.drop("count"), "prefix-postings")


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges for the candidate pairs (``node``, ``other``) that meet the Jaccard threshold.

    Before the sets are joined in, a positional filter drops pairs whose suffixes, starting at the
    shared signature, are too short to reach the required overlap.
    """
    min_overlap = (F.col("size") + F.col("other.size")) * threshold / (
        1 + threshold
    ) - _EPSILON
    pairs = materialize(
        candidates.filter("node != other.node")
        .filter(F.least("rest", "other.rest") >= min_overlap)
        .select("node", F.col("other.node").alias("parent"))
        .distinct(),
        "candidate-pairs",
    )
    parent_sets = signature_sets.toDF("parent", "parent_set")
    hot_keys = find_hot_keys(pairs, ["parent"], ["node"])
    set_pairs = salted_join(
        pairs.join(signature_sets, "node"), parent_sets, ["parent"], hot_keys
    )
    matches = set_pairs.filter(
        jaccard_similarity(F.col("set"), F.col("parent_set"), threshold) >= threshold
    )
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    return materialize(matches.select(*endpoints), "similar-sets")


def _with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = join_lookup(df, connected_components(edges), ["node"], "left")
    return joined.withColumn("root", F.coalesce("root", "node"))

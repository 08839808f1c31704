"""Test SimHash grouping and connected components against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from courtlake.llm import components, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    brute_force_components,
    min_id,
    generate_text,
    collect_multiset,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@settings(deadline=None)
@given(st.text("aAÉ \t\x0b\x1c\x85 ", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@settings(deadline=None)
@given(st.sets(st.integers(0, 63), max_size=5), st.integers(2, 7))
def test_segment_plan_covers_all_fingerprints_within_max_distance(
    flipped_bits, segments
):
    difference = sum(1 << bit if bit < 63 else -(1 << 63) for bit in flipped_bits)
    plan = simhash.plan_segments(segments, len(flipped_bits))
    assert any(difference & mask in hamming_ball for mask, hamming_ball in plan)


def test_segment_count_decreases_with_corpus_size():
    assert [
        simhash.choose_segment_count(count, 4) for count in (10**3, 10**6, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize("segments", [2, 3])
def test_dense_clusters_and_chains_yield_exact_components_with_few_edges(
    table, as_if_huge, segments
):
    rng, fingerprints = random.Random(segments), {0}
    for num_flips in [3] * 300 + [6] * 100:
        fingerprints.add(sum(1 << bit for bit in rng.sample(range(24), num_flips)))
    current = -1
    for _ in range(100):
        fingerprints.add(
            current := current
            ^ sum(1 << bit for bit in rng.sample(range(63), 4 + current % 2))
        )

    fingerprints_df = table([(value,) for value in fingerprints], "fingerprint bigint")
    edges = np.array(
        simhash.find_near_duplicate_edges(
            fingerprints_df, 4, segments, tile_size=8
        ).collect()
    ).T
    groups = brute_force_components(
        fingerprints, lambda left, right: distance(left, right) <= 4
    )
    expected_roots = {
        node: min(group) for node, group in groups.items() if node != min(group)
    }
    assert dict(components.contract_to_stars(edges).T.tolist()) == expected_roots
    assert edges.shape[1] < 8 * len(fingerprints)


def test_connected_components_resolves_chain_and_hub_across_partitions(
    table, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(40), 40)
    spokes = dict.fromkeys(range(101, 300), 100)
    edges_df = table([*zip(chain, chain[1:]), *spokes.items()], components.EDGE_SCHEMA)
    roots_df = components.connected_components(edges_df)
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | spokes


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(
    table, odd_documents
):
    near_duplicates = [
        (100 + n, replace_words(generate_text(50 + n % 2, 900), n, words=1 + n % 3))
        for n in range(20)
    ]
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in EDGE_CASE_ROWS + near_duplicates
    ]
    groups = brute_force_components(
        rows, lambda left, right: distance(left[1], right[1]) <= 4
    )
    assert len({value for _, value in groups[rows[-2]]}) > 2

    documents_df = odd_documents.unionByName(
        table(near_duplicates), allowMissingColumns=True
    )
    actual = simhash.group_near_duplicates(documents_df).collect()
    assert Counter(
        (r.document.doc_id, r.fingerprint % 2**64, r.first.doc_id) for r in actual
    ) == (Counter((*row, min_id(groups[row])) for row in rows))


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    dropped = Counter(
        row[:2]
        for row in (
            collect_multiset(odd_documents) - collect_multiset(deduplicated_df)
        ).elements()
    )
    assert dropped == Counter(
        [
            (3, ""),
            (6, generate_text(1)),
            (7, generate_text(7)),
            (None, generate_text(7)),
        ]
    )

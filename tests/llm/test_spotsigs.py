"""Test SpotSigs extraction and clustering against a pure-Python, brute-force reference."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from courtlake.llm import spotsigs
from courtlake.llm.words import COMMON_WORDS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_words,
    brute_force_components,
    min_id,
    generate_text,
    collect_multiset,
)

COMMON = set(COMMON_WORDS)


def reference_spot_signatures(
    text: str | None, length: int = 3, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [word for word in words if word not in COMMON]
    signatures = set()
    offset = 0
    for position, word in enumerate(words):
        offset += word not in COMMON
        if word in COMMON or position == 0 or len(content_words) == len(words):
            chain = content_words[
                offset + distance - 1 : offset + length * distance : distance
            ]
            signatures.add((word, *chain))
    return frozenset(signatures)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize("length, distance", [(3, 1), (2, 2)])
def test_signature_similarity_matches_reference(table, length, distance):
    pairs = [
        (generate_text(n, 200), replace_words(generate_text(n, 200), n, words=5 * n))
        for n in range(6)
    ]
    pairs += [
        (None, ""),
        (None, "a"),
        ("x y z w v", "x y z w q"),
        ("the of the", "The, OF the!"),
    ]
    left, right = (
        spotsigs.extract_signatures(F.col(c), COMMON_WORDS, length, distance)
        for c in "ab"
    )
    actual_df = table(pairs, "a string, b string").select(
        F.size(left),
        spotsigs.jaccard_similarity(left, right),
        spotsigs.fingerprint(left) == spotsigs.fingerprint(right),
    )
    expected_signatures = [
        [reference_spot_signatures(text, length, distance) for text in pair]
        for pair in pairs
    ]
    assert actual_df.collect() == [
        (len(a), jaccard(a, b), a == b) for a, b in expected_signatures
    ]


def test_similarity_is_robust_to_navigation_boilerplate(table):
    with_boilerplate = (
        f"Home | News | Login\n{generate_text(1, 300)} ba do ki\n"
        + "Sport | Weather | Shop " * 100
    )
    pair_df = table(
        [(with_boilerplate, f"{generate_text(1, 300)} ba do ki")], "a string, b string"
    )
    similarity = spotsigs.jaccard_similarity(
        spotsigs.extract_signatures(F.col("a")), spotsigs.extract_signatures(F.col("b"))
    )
    assert pair_df.select(similarity).first()[0] > 0.95


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_clusters_match_brute_force_for_edge_cases_and_borderline_duplicates(
    table, odd_documents, threshold
):
    near_duplicates = [
        (100 + n, replace_words(generate_text(50 + n % 3, 60 + 2 * n), n, 1 + n % 7))
        for n in range(90)
    ]
    rows = [
        (doc_id, reference_spot_signatures(text))
        for doc_id, text in EDGE_CASE_ROWS + near_duplicates
    ]
    groups = brute_force_components(
        rows, lambda left, right: jaccard(left[1], right[1]) >= threshold
    )
    documents_df = odd_documents.unionByName(
        table(near_duplicates), allowMissingColumns=True
    )
    clusters_df = spotsigs.cluster_near_duplicates(documents_df, threshold)
    assert collect_multiset(clusters_df) == Counter(
        (row[0], min_id(groups[row])) for row in rows
    )


def test_empty_input_produces_no_clusters(table):
    assert spotsigs.cluster_near_duplicates(table([])).isEmpty()

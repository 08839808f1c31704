"""Test phrase search and contamination detection against a brute-force word scan."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtlake.llm.decontamination import measure_contamination, drop_contaminated
from courtlake.llm.positional_index import PositionalIndex
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, collect_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        width = min(len(item), 13)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hits.update(range(start, start + width))
            matched_ids.add(item_id)
    item_ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(hits),
        item_ids_csv,
        bool(hits) and 20 * len(hits) >= len(words),
    )


def collect_contamination(documents, benchmark, **options) -> Counter:
    report = measure_contamination(
        PositionalIndex.build(documents), benchmark, **options
    )
    formatted = report.withColumn("item_ids", F.array_join("item_ids", ","))
    return collect_multiset(
        formatted, "document.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def test_contamination_matches_reference_on_edge_cases(table, odd_documents):
    items = [
        (10, generate_text(7, 20).upper()),
        (9, generate_text(7, 14)),
        (9, generate_text(9, 13)),
        (None, generate_text(10)),
    ]
    items += [
        (2, None),
        (3, "?!"),
        (4, "🏀 THREE, four"),
        (4, "🏀 THREE, four"),
        (5, generate_text(5, 40)),
    ]
    benchmark = table(items, BENCHMARK_SCHEMA).withColumns(
        {"words": F.lit(1), "phrase_id": F.lit(2)}
    )
    assert collect_contamination(odd_documents, benchmark) == Counter(
        reference_contamination(*row, items) for row in EDGE_CASE_ROWS
    )


def test_overlapping_ngrams_of_frequent_words_without_broadcasts(table, as_if_huge):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("aaab", k=rng.randrange(40)))) for n in range(60)]
    items = [
        (n, " ".join(rng.choices("aab", k=size))) for n, size in enumerate([6, 13, 25])
    ]
    items.append((3, "a " * 30))
    expected = Counter(reference_contamination(*row, items) for row in rows)
    assert (
        collect_contamination(table(rows), table(items, BENCHMARK_SCHEMA)) == expected
    )


def test_drops_documents_with_at_least_five_percent_overlap(table, odd_documents):
    passage = generate_text(20, 13)
    boundary_cases = table(
        [
            (30, passage + " x" * 247),
            (31, passage + " x" * 248),
            (32, generate_text(20, 12)),
        ]
    )
    documents = odd_documents.unionByName(boundary_cases, allowMissingColumns=True)
    clean_df = drop_contaminated(
        documents, table([(1, passage), (2, generate_text(7))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents.columns
    assert Counter(
        row[0]
        for row in (collect_multiset(documents) - collect_multiset(clean_df)).elements()
    ) == Counter([7, 7, None, 30])


def test_sorting_changes_only_posting_order(odd_documents):
    sorted_index, unsorted_index = (
        PositionalIndex.build(odd_documents, sort=sort) for sort in (True, False)
    )
    assert collect_multiset(sorted_index.postings) == collect_multiset(
        unsorted_index.postings
    )


def test_empty_tables(table):
    assert not collect_contamination(table([]), table([(1, "a b")], BENCHMARK_SCHEMA))
    assert collect_contamination(table([(1, "a b")]), table([], BENCHMARK_SCHEMA)) == {
        (1, 2, 0, "", False): 1
    }


@pytest.mark.parametrize(
    "slop, expected",
    [
        (0, [(0, 1, 3)]),
        (1, [(0, 1, 3), (1, 0, 3)]),
        (2, [(0, 1, 3), (1, 0, 3), (2, 0, 2), (3, 0, 4)]),
    ],
)
def test_persisted_index_matches_phrases_within_slop(
    spark, table, tmp_path, slop, expected
):
    texts = [
        "so red fox ran",
        "red old fox ran",
        "fox red ran",
        "red a fox b ran",
        "red fox",
    ]
    PositionalIndex.build(table(enumerate(texts)), str(tmp_path / "index"))
    phrases = table(
        [(1, ["red", "fox", "ran"]), (2, [])], "phrase_id int, words array<string>"
    )
    matches = PositionalIndex.open(spark, str(tmp_path / "index")).matches(
        phrases, slop
    )
    assert collect_multiset(
        matches, "document.doc_id", "first_word", "last_word"
    ) == Counter(expected)

"""Test Stupid Backoff scores against an in-memory n-gram reference implementation."""

import math
from collections import Counter

import regex

from courtlake.llm import backoff
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text


def words(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_ngram_counts(texts: list[str | None], order: int) -> Counter:
    return Counter(
        tokens[start : start + length]
        for tokens in map(words, texts)
        for start in range(len(tokens))
        for length in range(min(order, len(tokens) - start) + 1)
    )


def reference_score(text: str | None, counts: Counter, order: int) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    return sum(
        math.log10(score(tokens[max(i - order, 0) : i]))
        for i in range(1, len(tokens) + 1)
    )


def assert_scores(scored, expected: list[tuple]) -> None:
    actual = [
        (row.doc_id, row.n_words, round(row.log10_score, 5)) for row in scored.collect()
    ]
    assert Counter(actual) == Counter(
        (i, len(words(t)), round(s, 5)) for i, t, s in expected
    )


def test_leave_one_out_scores_match_reference_on_edge_cases(
    odd_documents, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    monkeypatch.setattr(backoff, "WORDS_PER_BUCKET", 10_000)
    all_counts = reference_ngram_counts([text for _, text in EDGE_CASE_ROWS], 3)
    expected = [
        (i, t, reference_score(t, all_counts - reference_ngram_counts([t], 3), 3))
        for i, t in EDGE_CASE_ROWS
    ]
    assert_scores(backoff.score_within_corpus(odd_documents), expected)


def test_scores_documents_with_counts_from_another_corpus(table):
    train_texts = [generate_text(1, 400), "a b c d e"]
    texts = [generate_text(1, 30), generate_text(2), "a b c d x e", None]
    counts = backoff.count_ngrams(table(enumerate(train_texts)), 4)
    ref_counts = reference_ngram_counts(train_texts, 4)
    scored = backoff.score(table(enumerate(texts)), counts)
    assert_scores(
        scored,
        [
            (i, text, reference_score(text, ref_counts, 4))
            for i, text in enumerate(texts)
        ],
    )
    seen, unseen, _, empty = (
        row.perplexity for row in scored.orderBy("doc_id").collect()
    )
    assert seen < 2 < unseen and empty is None


def test_empty_tables(table):
    assert backoff.score_within_corpus(table([]), order=1).isEmpty()
    scored = backoff.score(
        table([(1, "a b")]), backoff.count_ngrams(table([]), order=1)
    )
    assert_scores(scored, [(1, "a b", 2 * math.log10(0.4))])

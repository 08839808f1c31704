"""Language model scoring with Stupid Backoff (Brants et al., 2007), using count tables and joins.

For each n-gram length, documents are exploded into n-grams, which are aggregated into a
hash-partitioned count table and joined back to the documents. Word scores are then summed per
document. A word's score is ``count(history, word) / count(history)`` or, for an unseen n-gram,
``BACKOFF_FACTOR`` times its score with one less word of history. With no history, the score is the
word's relative frequency. An out-of-vocabulary word backs off once more, to a count of one.

Documents are processed in blocks of a few megabytes. Each block emits its distinct n-grams once,
packed into one row per hash bucket, so frequent n-grams do not cause skew and no task holds more
than one block or bucket. N-grams are identified by a 63-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.corpus import select_id_and_text
from courtlake.llm.layout import materialize
from courtlake.llm.words import (
    Words,
    to_list_array,
    bounded_batches,
    flatten_lists,
    split_words,
)
from courtlake.sources.scratch import temporary_folder

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4
WORDS_PER_BUCKET = 1_000_000

_BLOCK_SCHEMA = "doc_ids array<bigint>, n_words bigint, vocabulary binary, codes binary, offsets binary"
_WORD_DTYPES = {"vocabulary": "<u8", "codes": "<i4", "offsets": "<i8"}


@dataclass(frozen=True)
class NgramCounts:
    """One (``ngram``, ``count``) table per n-gram length, starting at 1, and the total word count."""

    tables: list[DataFrame]
    n_words: int


def count_ngrams(documents: DataFrame, order: int = NGRAM_ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in the corpus, for use in scoring other texts."""
    blocks = _tokenize_into_blocks(documents)
    n_words = _count_words(blocks)
    tables = [
        _build_count_table(blocks, length, _num_buckets(n_words))
        for length in range(1, order + 1)
    ]
    return NgramCounts([materialize(table, "n-grams") for table in tables], n_words)


def score(
    documents: DataFrame, counts: NgramCounts, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score each row using n-gram counts from a trusted reference corpus.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over all words) and ``perplexity``.

    Null or empty text has no words, a score of 0 and null perplexity. Long texts are not truncated.
    Each row is a separate document, even if its id is duplicated or null. Other columns are
    ignored. Empty input gives an empty result, and empty counts make every word out-of-vocabulary.
    """
    blocks = _tokenize_into_blocks(documents)
    n_buckets = _num_buckets(max(counts.n_words, _count_words(blocks)))
    joined = [
        _join_counts(blocks, table, i + 1, n_buckets)
        for i, table in enumerate(counts.tables)
    ]
    return _sum(blocks, joined, counts.n_words, backoff, leave_out=False)


def score_within_corpus(
    documents: DataFrame, order: int = NGRAM_ORDER, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Like ``score``, but using leave-one-out counts from all other rows, including duplicates."""
    blocks = _tokenize_into_blocks(documents)
    n_words = _count_words(blocks)
    n_buckets, joined = _num_buckets(n_words), []
    # Process the longest n-grams first, as they use the most disk. Delete each table after its join.
    for length in range(order, 0, -1):
        with temporary_folder(blocks.sparkSession, "n-grams") as path:
            # Prune n-grams that occur only once, since their leave-one-out count is always zero.
            table = materialize(
                _build_count_table(blocks, length, n_buckets, min_count=2),
                "n-grams",
                path,
            )
            joined.append(_join_counts(blocks, table, length, n_buckets))
    return _sum(blocks, joined, n_words, backoff, leave_out=True)


def _tokenize_into_blocks(documents: DataFrame) -> DataFrame:
    """Tokenize the documents once and materialize the result as one row per block."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            words = split_words(batch["text"])
            arrays = {
                c: [getattr(words, c).astype(t).tobytes()]
                for c, t in _WORD_DTYPES.items()
            }
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            yield pa.record_batch(
                {"doc_ids": doc_ids, "n_words": [len(words.codes)], **arrays}
            )

    blocks = select_id_and_text(documents).mapInArrow(tokenize_batches, _BLOCK_SCHEMA)
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )


def _build_count_table(
    blocks: DataFrame, length: int, n_buckets: int, min_count: int = 1
) -> DataFrame:
    """Build the count table for n-grams of the given length."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(
            flatten_lists(bucket["ngrams"]), return_inverse=True
        )
        counts = np.bincount(inverse, flatten_lists(bucket["counts"])).astype(np.int64)
        return pa.table({"ngram": ngrams, "count": counts}).filter(counts >= min_count)

    by_bucket = _explode_ngrams(blocks, length, n_buckets).groupBy("bucket")
    return by_bucket.applyInArrow(sum_counts, "ngram bigint, count bigint")


def _explode_ngrams(blocks: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """Emit one row per block and bucket with its distinct n-grams (ascending) and their counts."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams, counts = np.unique(
                _hash_ngrams(_deserialize_words(block), length)[0], return_counts=True
            )
            bucket_ids, sizes = np.unique(
                (ngrams >> 32) * n_buckets >> 31, return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(bucket_ids)),
                    "bucket": bucket_ids,
                    "ngrams": to_list_array(ngrams, sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )

    schema = "block bigint, bucket bigint, ngrams array<bigint>, counts array<int>"
    return blocks.select("block", *_WORD_DTYPES).mapInArrow(explode_batches, schema)


def _join_counts(
    blocks: DataFrame, table: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    """Replace each exploded n-gram with its count in ``table``, defaulting to 0."""

    def lookup_counts(queries: pa.Table, reference: pa.Table) -> pa.Table:
        indices = pc.index_in(pc.list_flatten(queries["ngrams"]), reference["ngram"])
        counts = reference["count"].take(indices).fill_null(0).to_numpy()
        sizes = pc.list_value_length(queries["ngrams"]).to_numpy()
        return queries.select(["block", "bucket"]).append_column(
            "counts", to_list_array(counts, sizes)
        )

    queries = _explode_ngrams(blocks, length, n_buckets).drop("counts")
    reference = table.withColumn(
        "bucket", F.shiftright(F.shiftright("ngram", 32) * n_buckets, 31)
    )
    by_bucket = queries.groupBy("bucket").cogroup(reference.groupBy("bucket"))
    joined = by_bucket.applyInArrow(
        lookup_counts, "block bigint, bucket bigint, counts array<bigint>"
    )
    return materialize(
        joined.withColumn("length", F.lit(length)), f"joined-{length}-grams"
    )


def _sum(
    blocks: DataFrame,
    joined: list[DataFrame],
    total_words: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    """Cogroup each block with its n-gram counts of all lengths and sum word scores per document."""
    order = len(joined)

    def sum_per_document(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        words = _deserialize_words(block)
        block_counts = block_counts.sort_by("bucket")
        doc_indices = words.owners()
        n_words = np.diff(words.offsets)
        history_counts = np.maximum(total_words - leave_out * n_words, 1)[doc_indices]
        scores = 1 / history_counts
        for length in range(1, order + 1):
            ngrams, ends = _hash_ngrams(words, length)
            inverse = np.unique(ngrams, return_inverse=True)[1]
            counts = flatten_lists(
                block_counts.filter(pc.equal(block_counts["length"], length))["counts"]
            )[inverse]
            if leave_out:
                counts = counts - _count_occurrences(
                    doc_indices[ends].astype(np.int64) << 32 | inverse
                )
            ratios = counts / np.maximum(history_counts[ends], 1)
            scores[ends] = np.where(counts > 0, ratios, backoff * scores[ends])
            history_counts = np.zeros(len(scores) + 1, np.int64)
            history_counts[ends + 1] = counts
        doc_scores = np.bincount(doc_indices, np.log10(scores), len(n_words)).astype(
            np.float64
        )
        doc_ids = pc.list_flatten(block["doc_ids"])
        return pa.table(
            {"doc_id": doc_ids, "n_words": n_words, "log10_score": doc_scores}
        )

    by_block = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, joined).groupBy("block")
    )
    schema = "doc_id bigint, n_words bigint, log10_score double"
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return by_block.applyInArrow(sum_per_document, schema).withColumn(
        "perplexity", perplexity
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _num_buckets(n_words: int) -> int:
    return max(math.ceil(n_words / WORDS_PER_BUCKET), 1)


def _deserialize_words(block: pa.Table | pa.RecordBatch) -> Words:
    return Words(
        **{c: np.frombuffer(block[c][0].as_py(), t) for c, t in _WORD_DTYPES.items()}
    )


def _hash_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word index of each n-gram that does not cross a document boundary."""
    hashes, starts = words.grams(range(length))
    return (hashes >> np.uint64(1)).view(np.int64), starts + length - 1


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]

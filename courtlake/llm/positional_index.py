"""A positional inverted index of a corpus, with exact phrase and proximity search.

Each task indexes its own documents and writes their postings sorted by term, so building the index
needs no shuffle and frequent terms are spread across all files. A search subtracts each term's phrase
offset from its positions and intersects the posting lists, rarest terms first. Only the rarest terms'
lists are used in full; the rest are filtered to candidate documents. Uses only built-in Spark SQL.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.corpus import document_key, text_or_empty
from courtlake.llm.layout import materialize, join_lookup

# Number of rarest terms per phrase whose posting lists are intersected across the whole index.
LEADING_TERMS = 2

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_POSITION_KEY = ["document", "position"]


def tokenize_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Stored postings: ``term`` (a word's 64-bit hash), ``document`` and ``position`` (zero-based).

    ``document`` is the struct from ``corpus.document_key``. Each indexed row also has a sentinel
    posting with a null term, positioned after its last word.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str | None = None, *, sort: bool = True
    ) -> "PositionalIndex":
        """Index every word and write the postings to a new directory, in shared scratch by default.

        With ``sort``, each term's postings are contiguous within a file, but a task buffers or
        spills about 15 times the size of its texts. Without it, postings are streamed to their
        files, which suits an index that is searched once. Search results are the same either way.
        """
        words_with_sentinel = F.array_append(
            tokenize_words(text_or_empty()), F.lit(None).cast("string")
        )
        keyed = documents.select(document_key().alias("document"), "text")
        words = keyed.select(
            "document", F.posexplode(words_with_sentinel).alias("position", "word")
        )
        term = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
        postings = words.select(term.alias("term"), *_POSITION_KEY)
        if sort:
            postings = postings.sortWithinPartitions("term")
        return cls(materialize(postings, "postings", path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written by ``build``, without re-reading the corpus."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``document`` and ``n_words`` for each indexed row."""
        sentinels = self.postings.filter("term IS NULL")
        return sentinels.select(
            "document", F.col("position").cast("bigint").alias("n_words")
        )

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find phrases (a unique ``phrase_id`` and an array of ``words``) in the corpus.

        With ``slop=0`` the words must be consecutive and in order. Otherwise they may be separated
        or reordered, as long as their adjusted positions (position minus phrase offset) differ by
        at most ``slop``; a single occurrence may then match a word that the phrase repeats.

        Returns ``document``, ``phrase_id``, ``start`` (the minimum adjusted position), and
        ``first_word`` and ``last_word``, the positions that the match spans. Overlapping matches
        are all returned. An empty phrase matches nothing.
        """
        terms = self._ranked_terms(phrases)
        rarest_terms = terms.filter(F.col("rank") <= LEADING_TERMS)
        shift = F.explode(F.sequence(F.lit(0), F.lit(slop))).alias("shift")

        term_hits = join_lookup(
            self.postings, rarest_terms, ["term"], "inner", _POSITION_KEY
        ).select("*", shift)
        candidates = materialize(
            term_hits.withColumn("start", F.expr("position - offset - shift"))
            .groupBy("document", "phrase_id", "start", "length")
            .agg(F.expr("bit_count(bit_or(shiftleft(1, rank)))").alias("lists"))
            .filter(F.col("lists") == F.least("length", F.lit(LEADING_TERMS)))
            .select("document", "phrase_id", "start"),
            "candidates",
        )

        candidate_documents = materialize(
            candidates.select("document").distinct(), "candidate-documents"
        )
        postings = self._postings_of(terms)
        postings = join_lookup(
            postings, candidate_documents, ["document"], "left_semi", ["position"]
        )
        expected_terms = join_lookup(
            candidates, terms, ["phrase_id"], "inner", ["document", "start"]
        )
        return (
            expected_terms.select("*", shift)
            .withColumn("position", F.expr("start + offset + shift"))
            .join(postings, [*_POSITION_KEY, "term"], "left_semi")
            .groupBy("document", "phrase_id", "start", "length")
            .agg(
                (F.count_distinct("offset") if slop else F.count("offset")).alias(
                    "lists"
                ),
                F.min("shift").alias("least_shift"),
                F.min("position").alias("first_word"),
                F.max("position").alias("last_word"),
            )
            .filter("lists = length AND least_shift = 0")
            .select("document", "phrase_id", "start", "first_word", "last_word")
        )

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return one row per word of each phrase, ranked by corpus frequency (``rank`` 1 is rarest)."""
        words = phrases.select(
            "phrase_id",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "word"),
        )
        terms = materialize(
            words.withColumn("term", F.xxhash64("word")).drop("word"), "terms"
        )
        frequencies = materialize(
            self._postings_of(terms).groupBy("term").count(), "frequencies"
        )
        terms_with_counts = join_lookup(
            terms, frequencies, ["term"], "left", ["phrase_id"]
        )
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return materialize(
            terms_with_counts.withColumn("rank", F.row_number().over(rarest_first)),
            "ranked-terms",
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        distinct_terms = terms.select("term").distinct()
        return join_lookup(
            self.postings, distinct_terms, ["term"], "left_semi", _POSITION_KEY
        )

"""Detection of benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.llm.corpus import document_key, text_or_empty
from courtlake.llm.layout import materialize, join_lookup
from courtlake.llm.positional_index import PositionalIndex, tokenize_words
from courtlake.sources.scratch import temporary_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` (string), ``words`` and their hash ``phrase_id`` for each sliding window.

    Items with fewer than ``window_size`` words produce one window; items with no words produce none.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"),
        tokenize_words(text_or_empty()).alias("all_words"),
    ).filter(F.size("all_words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - window_size + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.slice("all_words", start, window_size)
    )
    exploded = items.select("item_id", F.explode(windows).alias("words"))
    return exploded.withColumn("phrase_id", F.xxhash64("words"))


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's overlap with windows of benchmark items (``item_id``, ``text``).

    Returns ``document``, ``n_words``, ``n_hit`` (words covered by any matching window),
    ``item_ids`` (matching items, as sorted strings) and ``contaminated`` (overlap is nonzero and at
    least ``min_hit_percent`` of all words). A positive ``slop`` also matches lightly edited windows.

    Null or empty text has no words and is clean. Long texts are not truncated. Duplicate rows get
    the same result, while different texts with the same or a null id are evaluated separately.
    Benchmark rows sharing an id form one item. Items with a null id count toward ``n_hit`` but are
    not listed. Other columns are ignored. An empty corpus gives no rows, an empty benchmark no hits.
    """
    windows = materialize(
        build_benchmark_windows(benchmark, window_size).distinct(), "windows"
    )
    phrases = windows.select("phrase_id", "words").distinct()
    matches = materialize(index.matches(phrases, slop), "matches")

    phrase_items = windows.select("phrase_id", "item_id")
    item_matches = join_lookup(
        matches, phrase_items, ["phrase_id"], "inner", ["document", "start"]
    )
    hits = (
        item_matches.withColumn("new_words", _newly_covered_words())
        .groupBy("document")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_lookup(
        index.lengths(), materialize(hits, "hits"), ["document"], "left"
    ).select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.array_sort("item_ids"), F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _newly_covered_words() -> Column:
    """Count the words in a match that are not covered by earlier matches in the same document."""
    window_spec = Window.partitionBy("document").orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.greatest(
        F.col("last_word") - F.greatest(prev_max_end, F.col("first_word") - 1), F.lit(0)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all input columns."""
    with temporary_folder(documents.sparkSession, "postings") as path:
        index = PositionalIndex.build(documents, path, sort=False)
        report = measure_contamination(index, benchmark, window_size, min_hit_percent)
        flagged = materialize(
            report.filter("contaminated").select("document").distinct(), "contaminated"
        )
    keyed_rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return join_lookup(keyed_rows, flagged, ["document"], "left_anti").select("row.*")

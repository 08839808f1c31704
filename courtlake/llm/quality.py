"""A quality classifier based on a small, interpretable rule ensemble over text statistics.

Statistics and rules are built-in Spark expressions, so scoring is a single scan with no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm import rule_ensemble
from courtlake.llm.corpus import sample_labelled_documents, text_or_empty
from courtlake.llm.rule_ensemble import RuleEnsemble
from courtlake.llm.words import COMMON_WORDS

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3

# The fraction of a text's characters in each of these classes is used as a feature.
_CHARACTER_CLASSES = {
    "upper_case": r"\p{Lu}",
    "digit": r"[0-9]",
    "symbol": r"[#$%&*+/<=>@\\^_{|}~]",
    "exclamation": r"[!?]",
    "full_stop": r"[.。]",
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a ``statistics`` struct computed over its full text."""
    text = text_or_empty()
    tokenized = documents.select(
        F.struct("*").alias("row"),
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in _CHARACTER_CLASSES.items()
        ),
    )
    num_chars = F.col("characters")
    num_words = F.size("words")
    num_lines = F.size("lines")
    common_words = F.filter("words", lambda word: word.isin(*COMMON_WORDS))
    consecutive_repeats = F.filter(
        "words", lambda word, index: word == F.get("words", index - 1)
    )
    statistics = {
        "words": num_words,
        "characters_per_word": _ratio(num_chars, num_words),
        "words_per_line": _ratio(num_words, num_lines),
        "common_word_share": _ratio(F.size(common_words), num_words),
        "echoed_word_share": _ratio(F.size(consecutive_repeats), num_words),
        "distinct_word_share": _ratio(F.size(F.array_distinct("words")), num_words),
        "distinct_line_share": _ratio(F.size(F.array_distinct("lines")), num_lines),
        **{
            f"{name}_share": _ratio(F.col(name), num_chars)
            for name in _CHARACTER_CLASSES
        },
    }
    fields = (value.cast("double").alias(name) for name, value in statistics.items())
    # Use a generator (explode) so the statistics are computed once, however many rules read them.
    return tokenized.select(
        "row", F.explode(F.array(F.struct(*fields))).alias("statistics")
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Train on at most ``max_rows`` labelled documents (see ``corpus.sample_labelled_documents``).

    The statistics are collected to the driver, but not the texts. With no training examples, every
    text scores 0.5.
    """
    examples = with_statistics(
        sample_labelled_documents(documents, labels, label, max_rows)
    )
    table = (
        examples.select("row.doc_id", "row.label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: np.array(table[name]) for name in table.column_names[2:]}
    return rule_ensemble.fit(features, np.array(table["label"]))


def score(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is high quality.

    A null text is scored as an empty one, whose statistics are all 0. The score depends only on the
    text, so null or duplicate ids and duplicate rows have no effect. Other columns pass through; an
    existing ``score`` is overwritten. Empty input produces an empty result.
    """
    row = F.col("row").withField("score", model.probability(F.col("statistics")))
    return with_statistics(documents).select(row.alias("row")).select("row.*")


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score`` is at least ``threshold``, leaving all columns unchanged."""
    meets_threshold = model.probability(F.col("statistics")) >= threshold
    return with_statistics(documents).filter(meets_threshold).select("row.*")

"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes ``(spark, documents, folder)``, where the corpus folder provides the labels and the
benchmark. All but the last preserve their input columns, regardless of name. No stage truncates
long texts, and each returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import decontamination, packing, quality, settings, simhash
from courtlake.llm.corpus import read_table, read_training_labels, repartition_if_small
from courtlake.llm.pii.surrogates import replace_personal_data


def filter_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality documents using rules trained on the labels in ``folder``.

    Rows are scored on their text alone, with null treated as empty, so duplicate rows are kept or
    dropped together. Rows that score exactly at the threshold are kept.
    """
    training_documents = read_table(spark, folder, "documents")
    model = quality.train(training_documents, read_training_labels(spark, folder))
    return quality.drop_low_quality(repartition_if_small(documents), model)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group, with null ids sorted last.

    Null, empty and blank texts form one group, and exact duplicates are reduced to one row.
    """
    return simhash.drop_near_duplicates(repartition_if_small(documents))


def decontaminate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages that match the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together; different texts with
    the same or a null id are evaluated independently.
    """
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.drop_contaminated(repartition_if_small(documents), benchmark)


def scrub_personal_data(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` to match. No rows are dropped.

    Rows without PII, including null and empty texts, are unchanged. Ids are not used, and duplicate
    rows are rewritten identically.
    """
    nested = repartition_if_small(documents).select(
        "text", F.struct("*").alias("given")
    )
    scrubbed = replace_personal_data(nested, settings.get_surrogate_key(spark))
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_replaced") > 0, length).otherwise(
            F.col("given.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return scrubbed.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its ``ids`` and sequence position.

    A null or empty text yields only the end-of-text token. Duplicate rows and null ids are packed
    like any other. Ties between pieces are broken by a seeded random value. Extra input columns are
    dropped.
    """
    pieces = packing.tokenize_into_pieces(
        repartition_if_small(documents), settings.get_tokenizer_path()
    )
    return packing.pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))

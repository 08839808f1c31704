"""Corpus readers, document keys and training data sampling."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.sources import files

SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from a corpus folder."""
    return repartition_if_small(read_table(spark, folder, "documents"))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels from a corpus folder, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise skip the shuffle."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    fs_paths = [files.get_fs_and_path(spark, unquote(path)) for path in paths]
    total_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_paths
    )
    return df.repartition(cores) if total_bytes < SMALL_TABLE_BYTES else df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a key shared only by duplicate rows. As a struct, it also joins on null ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null ids, labels other than 0 or 1, and ids with conflicting labels are dropped as unusable for
    training. Duplicate ids are deduplicated, keeping the lexicographically greatest text.
    """
    label_value = F.col(label_col).cast("int")
    valid_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("label"), F.max(label_value).alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label")
    )
    # Prefilter to an oversized sample so the exact sort and limit handle few rows at any scale.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    sample_key = deterministic_uniform("doc_id")
    sampled = (
        valid_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    examples = select_id_and_text(documents).join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

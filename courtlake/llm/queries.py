"""Entry points that run each corpus operator on a corpus folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import (
    backoff,
    decontamination,
    packing,
    quality,
    settings,
    sharding,
    simhash,
    spotsigs,
    toxicity,
)
from courtlake.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
    text_or_empty,
)
from courtlake.llm.pii.surrogates import replace_personal_data
from courtlake.llm.positional_index import PositionalIndex
from courtlake.llm.warc.pages import archive_pages, list_pages
from courtlake.sources.scratch import new_scratch_path

SHARD_TREE = sharding.ShardTree.uniform(
    regions=2, racks_per_region=4, shards_per_rack=5
)
ROW_OVERHEAD_BYTES = 16


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching items."""
    index = PositionalIndex.build(read_documents(spark, folder))
    return decontamination.measure_contamination(
        index, read_table(spark, folder, "benchmark")
    ).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out fold."""
    documents = read_documents(spark, folder)
    model = quality.train(documents, read_training_labels(spark, folder))
    return _to_predictions(quality.score(documents, model), quality.THRESHOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model of the corpus."""
    return backoff.score_within_corpus(read_documents(spark, folder))


def scrubbed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each text with surrogates, and count the mentions replaced."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return replace_personal_data(documents, settings.get_surrogate_key(spark))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's placement and checksum."""
    tokenizer_path = settings.get_tokenizer_path(tokenizer_dir)
    pieces = packing.tokenize_into_pieces(read_documents(spark, folder), tokenizer_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component."""
    return simhash.group_near_duplicates(read_documents(spark, folder)).select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in a new scratch directory, and list their contents."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, folder, "pages"), archive_dir)
    return list_pages(spark, archive_dir)


def spot_signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with a SpotSigs similarity of at least 0.8."""
    return spotsigs.cluster_near_duplicates(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold."""
    documents = read_documents(spark, folder)
    model = toxicity.train(documents, read_training_labels(spark, folder))
    return _to_predictions(toxicity.score(documents, model), toxicity.THRESHOLD)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and compute its shard after adding one more."""
    text = text_or_empty()
    documents = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_scale_out = SHARD_TREE.grown().shard_of(F.col("doc_id").cast("bigint"))
    return sharding.assign_shards(documents, SHARD_TREE).withColumn(
        "grown_shard", shard_after_scale_out
    )


def _to_predictions(scored_documents: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_documents.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )

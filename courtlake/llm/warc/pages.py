"""Archive web pages as WARC records with payload deduplication, and list archived pages."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.layout import materialize, join_lookup
from courtlake.llm.warc.source import read_warc, register

PAGE_ID_HEADER = "page-id"


def sha1_base32(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 of a binary column, as used in WARC digests."""

    def hex_to_base32hex(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    digits = F.transform(F.array(F.sha1(payload)), hex_to_base32hex)[0]
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the lowest
    id becomes a response record and its duplicates become revisit records that refer to it. Only
    the digests are shuffled, unless a very large number of payloads have duplicates.

    Null html is written as an empty payload, and payloads are never truncated. A null url or id
    omits the corresponding header, and null ids sort last. Duplicate rows produce identical
    records. Other columns are ignored. Empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("bigint")
    url = F.col("url").cast("string")
    df = pages.select(
        page_id, url, payload.alias("payload"), F.sha2(payload, 256).alias("sha")
    )
    df = df.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "sha")))
    )

    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(
            F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("pages")
        )
        .filter("pages > 1")
    )
    df = join_lookup(
        df, materialize(originals, "originals"), ["sha"], "left", ["page_id"]
    )
    is_revisit = F.col("original") != F.col("record_id")
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.col("url").alias("target_uri"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.create_map(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
            "headers"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def _record_id(key: Column) -> Column:
    """Derive a deterministic UUIDv8 from a hash of ``key``, so task retries write the same ids."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """List the pages written by ``archive_pages``, resolving each revisit to its response.

    Returns one row per record with ``page_id``, ``payload_bytes`` and ``payload_digest`` (both
    computed from the full payload on read), ``record_type`` and, for revisits, ``refers_to``
    (the page id of the response).
    """
    page_id = F.col("headers")[PAGE_ID_HEADER].cast("bigint").alias("page_id")
    columns = ["record_type", "record_id", "headers", "payload"]
    response_stats = read_warc(spark, path, columns, "record_type = 'response'").select(
        page_id,
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses = materialize(response_stats, "responses")

    columns = ["record_type", "refers_to", "headers"]
    revisit_records = read_warc(spark, path, columns, "record_type = 'revisit'")
    target_id = F.col("refers_to").alias("record_id")
    revisits = materialize(
        revisit_records.select(page_id, "record_type", target_id), "revisits"
    )
    targets = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    targets = targets.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    targets = materialize(targets.distinct(), "revisited")
    resolved = join_lookup(revisits, targets, ["record_id"], "left", ["page_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")

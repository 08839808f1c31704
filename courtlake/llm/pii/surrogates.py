"""Pseudonymize a corpus by assigning one surrogate per entity and replacing all its mentions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.corpus import text_or_empty
from courtlake.llm.layout import materialize, join_lookup
from courtlake.llm.pii import detection, generators

MAX_ATTEMPTS = 64

_ENTITY_KEY = ["kind", "entity"]


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced``, the number of mentions replaced.

    Covers email, street, IP and MAC addresses; phone, card, bank account and social security
    numbers; dates of birth, passwords, tokens, access keys and personal names. Surrogates preserve
    the kind, script and format of the original; names keep their gender, dates keep their year, and
    cards and accounts get valid check digits. All mentions of an entity map to the same surrogate
    across documents and spellings, and distinct entities get distinct surrogates (see
    ``assign_surrogates``). Values derived from ``key`` appear in query plans, and original values
    are written to the shared scratch directory, so both need the same protection as the corpus.

    Null, empty and PII-free texts are returned unchanged, without a shuffle. Long texts are scanned
    in full. Each row is rewritten separately, even with null or duplicate ids or duplicate rows.
    Other columns pass through; an existing ``n_replaced`` is overwritten. Empty input produces an
    empty result.
    """
    has_pii = detection.has_mentions(text_or_empty())
    pii_documents = _split_at_mentions(documents.filter(has_pii))
    mentions = pii_documents.select(
        "serial", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("serial", "place", "mention.*")
    mentions = mentions.withColumn(
        "entity", detection.normalize_entity(F.col("kind"), F.col("value"))
    )

    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEY), key)
    formatted_surrogate = generators.match_mention_format(
        F.col("kind"), F.col("value"), F.col("surrogate")
    )
    replacements = (
        join_lookup(mentions, surrogates, _ENTITY_KEY, "inner", ["serial", "place"])
        .select(
            "serial",
            F.struct(
                "place", F.concat("lead", formatted_surrogate).alias("text")
            ).alias("new"),
        )
        .groupBy("serial")
        .agg(F.sort_array(F.collect_list("new")).alias("new"))
    )
    replacement_texts = F.coalesce("new.text", F.array())
    segments = F.zip_with(
        "gaps",
        replacement_texts,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    row = F.col("row").withField("text", F.array_join(segments, ""))
    rewritten = pii_documents.join(replacements, "serial", "left").select(
        row.withField("n_replaced", F.size(replacement_texts)).alias("row")
    )
    unchanged = documents.filter(~has_pii).withColumn("n_replaced", F.lit(0))
    return unchanged.union(rewritten.select("row.*"))


def _split_at_mentions(documents: DataFrame) -> DataFrame:
    """Split each text into ``mentions`` and the ``gaps`` around them.

    Also returns a unique ``serial`` and the original ``row`` with its text cleared.
    """
    with_names = documents.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        text_or_empty().alias("text"),
        detection.extract_name_words(text_or_empty()).alias("names"),
    ).withColumn("pattern", detection.mention_pattern(F.col("names")))
    matches = F.regexp_extract_all("text", F.col("pattern"), 0)
    mentions = F.transform(
        matches, lambda match: detection.parse_mention(match, F.col("names"))
    )
    split_documents = with_names.select(
        "row",
        F.monotonically_increasing_id().alias("serial"),
        mentions.alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )
    return materialize(split_documents, "mentions")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a ``surrogate`` that is unique within its kind.

    A candidate is rejected if it is already assigned or matches a real value in the corpus. Given
    names and dates are exempt from the second check, as they are not identifying and have few
    possible values. When entities collide on a candidate, the lowest key-derived seed gets it and
    the others retry.
    """
    pending = materialize(entities.distinct(), "entities")
    identifying = pending.filter(
        ~F.col("kind").isin(detection.FEMALE, detection.MALE, "birth_date")
    )
    reserved = identifying.select("kind", F.col("entity").alias("surrogate"))
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialize(
            generators.with_candidates(pending, key, attempt), "candidates"
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        selected_entity = F.min_by("entity", "seed").alias("entity")
        assignments.append(
            materialize(
                available.groupBy("kind", "surrogate").agg(selected_entity),
                "surrogates",
            )
        )
        if assignments[-1].count() == candidates.count():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        pending = candidates.join(assignments[-1], _ENTITY_KEY, "left_anti")
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )

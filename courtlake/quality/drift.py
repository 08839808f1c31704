"""Source change detection: header drift, corrected and deleted rows, and reject rate spikes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.bronze.documents import open_documents
from courtlake.bronze.manifest import get_latest_record_counts
from courtlake.bronze.snapshots import SNAPSHOT_KEY, VERSION_ORDER
from courtlake.operators.counting import with_counts
from courtlake.operators.ranking import latest_per_key
from courtlake.operators.skew import find_hot_keys, join_group_summary, salted_join
from courtlake.operators.timeline import Timeline
from courtlake.schemas import (
    COUNTING_STATS,
    LEAGUE_DAY_KEY,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
)
from courtlake.silver.parsing import (
    parse_latest,
    parse_snapshots,
    select_parsed_snapshots,
    select_valid_rows,
)
from courtlake.silver.rules import BOTH_LOGS, PLAYER_LOG
from courtlake.sources.scratch import stage_as_parquet

_COMPARED_COLUMNS = sorted(
    ["team_id", "game_date", "minutes", "plus_minus", *COUNTING_STATS]
)


def detect_header_drift(snapshots: DataFrame) -> DataFrame:
    """Find headers in readable snapshots that are missing, duplicated or unexpected per endpoint."""
    drift_sql = """filter(
        transform(array_union(expected, listed), name -> (
            name AS header,
            array_size(listed) - array_size(array_remove(listed, name)) AS occurrences,
            array_contains(expected, name) AS is_expected)),
        found -> found.occurrences <> 1 OR NOT found.is_expected)"""
    expected_sql = _endpoint_headers_sql(
        {log.endpoint: log.expected_headers for log in BOTH_LOGS}
    )
    required_sql = _endpoint_headers_sql(
        {log.endpoint: log.required_headers for log in BOTH_LOGS}
    )
    drifted_headers = (
        open_documents(snapshots)
        .withColumn("expected", F.expr(expected_sql))
        .filter("readable AND sort_array(document.headers) <> expected")
        .withColumn("listed", F.array_compact("document.headers"))
        .selectExpr("file_path", *SNAPSHOT_KEY, f"inline({drift_sql})")
    )
    latest_versions = snapshots.groupBy(SNAPSHOT_KEY).agg(
        F.max(F.struct(*VERSION_ORDER)).alias("latest")
    )
    return join_group_summary(
        drifted_headers, latest_versions, SNAPSHOT_KEY
    ).selectExpr(
        "file_path",
        "header",
        *SNAPSHOT_KEY,
        "if(occurrences = 0, 'missing', if(is_expected, 'repeated', 'unexpected')) AS drift",
        "occurrences",
        f"occurrences = 0 AND array_contains({required_sql}, header) AS rejects_all",
        "file_path = latest.file_path AS is_latest",
    )


def diff_snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Return player rows added, removed or changed between a day's consecutive readable snapshots.

    Values are compared after parsing, so differences in formatting or header order are ignored.
    Days with a single snapshot are never parsed.
    """
    player_snapshots = snapshots.filter(F.col("endpoint") == PLAYER_ENDPOINT)
    revised_days = player_snapshots.groupBy(LEAGUE_DAY_KEY).count().filter("count > 1")
    revised_snapshots = join_group_summary(
        player_snapshots, revised_days, LEAGUE_DAY_KEY, "left_semi"
    )
    parsed = stage_as_parquet(
        parse_snapshots(revised_snapshots, [PLAYER_LOG]), "revised-rows"
    )

    versions = select_parsed_snapshots(parsed).filter("readable")
    version_pairs = (
        Timeline.of(versions, LEAGUE_DAY_KEY, VERSION_ORDER, reach=1)
        .look_back(lambda window: {"older_path": F.lag("file_path").over(window)})
        .rows.filter("older_path IS NOT NULL")
        .select("file_path", "older_path")
    )
    join_keys = ["file_path", *PLAYER_GAMES.key]
    player_rows = latest_per_key(
        select_valid_rows(parsed, PLAYER_LOG), join_keys, ["row_no"]
    )
    new_rows = player_rows.join(version_pairs, "file_path", "left_semi")
    old_rows = player_rows.withColumnRenamed("file_path", "older_path").join(
        version_pairs, "older_path"
    )
    diff_exprs = [
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    ]
    changed_columns_sql = f"array_compact(array({', '.join(diff_exprs)}))"
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        new_rows.select(*join_keys, F.struct(*_COMPARED_COLUMNS).alias("new"))
        .join(
            old_rows.select(*join_keys, F.struct(*_COMPARED_COLUMNS).alias("old")),
            join_keys,
            "full",
        )
        .filter("NOT old <=> new")
        .withColumn("change", change_type)
        .selectExpr(
            *join_keys,
            "change",
            f"if(change = 'changed', {changed_columns_sql}, array()) AS changed_columns",
            "old.points AS old_points",
            "new.points AS new_points",
        )
    )


def find_source_deletions(player_games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find stored player rows on loadable days that are absent from every day's latest snapshot."""
    key_columns = PLAYER_GAMES.key
    lineage_columns = [
        "league_id",
        "snapshot_date",
        "endpoint",
        "file_path",
        "row_no",
        "reason",
    ]
    parsed = parse_latest(snapshots, [PLAYER_LOG]).filter("status = 'success'")
    parsed = stage_as_parquet(
        parsed.select(*lineage_columns, *key_columns), "listed-keys"
    )
    days = select_parsed_snapshots(parsed).select(*LEAGUE_DAY_KEY, "file_path")
    return (
        salted_join(
            player_games,
            days,
            LEAGUE_DAY_KEY,
            find_hot_keys(player_games, LEAGUE_DAY_KEY, key_columns),
        )
        .join(
            select_valid_rows(parsed, PLAYER_LOG).select(key_columns),
            key_columns,
            "left_anti",
        )
        .select(*key_columns, *LEAGUE_DAY_KEY, "team_id", "points", "file_path")
    )


def count_date_mismatches(snapshots: DataFrame) -> DataFrame:
    """Count incoming rows whose game date differs from their snapshot date.

    The manifest counts these rows by snapshot date and the stored tables by game date, so both
    days fail reconciliation even though no data is lost.
    """
    return (
        parse_latest(snapshots)
        .filter("reason IS NULL AND game_date <> snapshot_date")
        .groupBy("league_id", "snapshot_date", "endpoint", "game_date")
        .agg(F.count("*").alias("row_count"))
    )


def compute_reject_rates(
    manifest: DataFrame,
    rejects: DataFrame,
    prior_days: int = 10,
    min_rejected: int = 5,
    spike_factor: int = 3,
) -> DataFrame:
    """Compute each league day's reject rate and the baseline rate over its ``prior_days``.

    A spike has at least ``min_rejected`` rows and a rate above ``spike_factor`` times the baseline.
    """
    daily_counts = (
        get_latest_record_counts(manifest)
        .withColumn(
            "raw_rows", F.expr("nvl(bronze_player_rows, 0) + nvl(bronze_team_rows, 0)")
        )
        .filter("raw_rows > 0")
    )
    # Each league has one row per date, so window partitions are bounded by the number of dates.
    prior_window = (
        Window.partitionBy("league_id")
        .orderBy("game_date")
        .rowsBetween(-prior_days, -1)
    )
    exceeds_threshold = f"""CAST(rejected AS decimal(19)) * prior_rows
        > CAST({int(spike_factor)} * prior_rejected AS decimal(19)) * raw_rows"""
    return (
        with_counts(daily_counts, LEAGUE_DAY_KEY, rejected=rejects)
        .withColumn("prior_rejected", F.sum("rejected").over(prior_window))
        .withColumn("prior_rows", F.sum("raw_rows").over(prior_window))
        .selectExpr(
            *LEAGUE_DAY_KEY,
            "raw_rows",
            "rejected",
            "rejected / raw_rows AS reject_rate",
            "prior_rejected / prior_rows AS prior_rate",
            f"(rejected >= {int(min_rejected)} AND {exceeds_threshold}) IS TRUE AS is_spike",
        )
    )


def _endpoint_headers_sql(headers: Mapping[str, list[str]]) -> str:
    """Build a SQL expression that returns the sorted headers for the row's endpoint."""
    header_literals = {
        endpoint: ", ".join(map(repr, sorted(names)))
        for endpoint, names in headers.items()
    }
    cases = [
        f"WHEN '{endpoint}' THEN array({names})"
        for endpoint, names in header_literals.items()
    ]
    return f"CASE endpoint {' '.join(cases)} END"

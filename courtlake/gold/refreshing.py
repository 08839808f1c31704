"""Incremental refresh of the gold tables, producing the same result as a full rebuild."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.gold import building, marts
from courtlake.gold.building import (
    DIM_GAME,
    FACT_PLAYER_GAME,
    FACT_TEAM_GAME,
    GOLD_TABLES,
)
from courtlake.gold.marts import (
    COMPLETENESS,
    FORM_GAMES,
    FORM_STATS,
    PLAYER_FORM,
    SCHEDULE_CONTEXT,
)
from courtlake.operators.comparing import DIFF_CONDITIONS, count_differences
from courtlake.operators.counting import union_all
from courtlake.operators.merge import (
    collect_distinct_dates,
    merge_rows,
    read_date_partitions_for_keys,
    split_affected_rows,
    upsert_latest,
)
from courtlake.operators.ranking import top_per_group
from courtlake.operators.skew import find_hot_keys, is_large, salted_join
from courtlake.operators.timeline import Timeline
from courtlake.schemas import GAME_ORDER, GAMES, PLAYER_GAMES, TEAM_GAMES, Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import stage_as_parquet, temporary_table
from courtlake.sources.store import Transaction, StoreSnapshot, TableStore

# Maps each gold table that can be overwritten by date to its upstream silver table.
UPSTREAM_TABLES = {
    FACT_PLAYER_GAME: PLAYER_GAMES,
    FACT_TEAM_GAME: TEAM_GAMES,
    DIM_GAME: GAMES,
    PLAYER_FORM: PLAYER_GAMES,
    SCHEDULE_CONTEXT: TEAM_GAMES,
}

# Window partition key and lookback size (in games) for each mart.
_LOOKBACK_BY_MART = {
    PLAYER_FORM: ("player_id", FORM_GAMES),
    SCHEDULE_CONTEXT: ("team_id", 1),
}


def refresh(gold: TableStore, silver: StoreSnapshot) -> None:
    """Atomically refresh all gold tables from ``silver``.

    The first run is a full build. Later runs overwrite the facts and the completeness mart for
    the changed dates, and the form and schedule context marts from the earliest changed date
    onward. This is a no-op if nothing has been loaded since the last run.
    """
    if building.is_current(gold.current(), silver):
        return

    def get_changed_dates(source: Table) -> list[date] | None:
        prev_version = txn.notes.get(building.SOURCE_METADATA_KEY, {}).get(source.name)
        return (
            None
            if prev_version is None
            else silver.days_changed_since(source, prev_version)
        )

    def refresh_table(table: Table) -> None:
        sources = (
            (GAMES, TEAM_GAMES)
            if table is COMPLETENESS
            else [UPSTREAM_TABLES.get(table, table)]
        )
        changed_dates = [get_changed_dates(source) for source in sources]
        if None in changed_dates:
            building.build(txn, table, silver)
        elif table is COMPLETENESS:
            _update_completeness(txn, silver, *changed_dates)
        elif table in _LOOKBACK_BY_MART:
            _update_mart(txn, table, silver.read(*sources), *changed_dates)
        elif table.day:
            df = silver.read_days(*sources, *changed_dates)
            txn.replace_days(table, *changed_dates, df, cluster=not is_large(df))

    with gold.change() as txn:
        run_concurrently(
            gold.spark, [partial(refresh_table, table) for table in GOLD_TABLES]
        )
        txn.notes[building.SOURCE_METADATA_KEY] = building.get_source_versions(silver)


def count_changes(before: StoreSnapshot, after: StoreSnapshot) -> DataFrame:
    """Count the rows in ``after`` and those added, removed or changed, per gold table and date."""

    def count_table_changes(table: Table) -> DataFrame:
        old, new = before.read(table), after.read(table)
        date_cols = [table.day] if table.day else []
        cluster_cols = (
            _clustering_columns(table) if len(table.key) > 1 and is_large(old) else []
        )
        counts = count_differences(
            old,
            new,
            list(dict.fromkeys([*table.key, *date_cols])),
            date_cols,
            cluster_cols,
        )
        period = f"string({table.day}) AS period" if table.day else "'all' AS period"
        return counts.selectExpr(
            f"'{table.name}' AS table_name", period, *DIFF_CONDITIONS
        )

    table_counts = run_concurrently(
        after.spark, [partial(count_table_changes, table) for table in GOLD_TABLES]
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in DIFF_CONDITIONS]
    period_counts = union_all(table_counts).groupBy("table_name", "period").agg(*sums)
    return period_counts.filter("row_count > 0 OR removed > 0")


def compute_affected_form(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recompute the form rows that may change when ``incoming`` is merged into ``existing``.

    For each affected player, this covers all rows from the earliest date with an inserted or
    replaced row. Only affected players' histories are sorted, and the result is staged as Parquet.
    """
    key = PLAYER_GAMES.key
    columns = [*key, "league_id", "game_date", *FORM_STATS]
    existing = existing.select(columns)
    incoming = stage_as_parquet(incoming.select(columns), "incoming")
    candidates, _ = split_affected_rows(existing, incoming, key)
    start_dates = stage_as_parquet(
        incoming.unionByName(candidates.join(incoming, key, "left_semi"))
        .groupBy("player_id")
        .agg(F.min("game_date").alias("refresh_from")),
        "starts",
    )
    merged = merge_rows(existing, incoming, key)
    histories = []
    if hot_keys := find_hot_keys(
        existing.unionByName(incoming), ["player_id"], GAME_ORDER
    ):
        hot_rows = salted_join(
            merged.filter(hot_keys.is_hot), start_dates, ["player_id"], hot_keys
        )
        histories.append(
            marts.player_history(stage_as_parquet(hot_rows, "hot-players"))
        )
        merged = merged.filter(~hot_keys.is_hot)
    # With hot keys excluded, the join and the window share a single shuffle.
    histories.append(
        Timeline(merged, ["player_id"], GAME_ORDER, hot=None).only_keys_in(start_dates)
    )
    form = union_all(map(marts.with_form, histories))
    return stage_as_parquet(
        form.filter("game_date >= refresh_from").select(PLAYER_FORM.columns), "form"
    )


def refresh_form(gold: TableStore, affected: DataFrame) -> None:
    """Upsert rows from ``compute_affected_form`` into the mart so it matches a full rebuild."""
    with gold.change() as txn:
        upsert_latest(txn, PLAYER_FORM, affected)


def _clustering_columns(table: Table) -> list[Column | str]:
    """Return the entity and month for history tables, otherwise the leading key column."""
    return (
        [table.history_of, F.trunc(table.day, "month")]
        if table.history_of
        else [table.key[0]]
    )


def _update_completeness(
    txn: Transaction,
    silver: StoreSnapshot,
    game_dates: list[date],
    team_game_dates: list[date],
) -> None:
    """Recompute changed game dates and the dates of games with team rows on a changed date."""
    changed_game_ids = silver.read_days(TEAM_GAMES, team_game_dates).select("game_id")
    dates = {
        *game_dates,
        *collect_distinct_dates(
            "game_date", _read_rows_for_games(silver, GAMES, changed_game_ids)
        ),
    }
    games = silver.read_days(GAMES, dates)
    team_games = _read_rows_for_games(silver, TEAM_GAMES, games.select("game_id"))
    txn.replace_days(COMPLETENESS, dates, marts.build_completeness(games, team_games))


def _read_rows_for_games(
    silver: StoreSnapshot, table: Table, game_ids: DataFrame
) -> DataFrame:
    return read_date_partitions_for_keys(silver, table, game_ids).join(
        game_ids, "game_id", "left_semi"
    )


def _update_mart(
    txn: Transaction, mart: Table, df: DataFrame, changed_dates: list[date]
) -> None:
    """Recompute a mart from the earliest changed date onward, using the minimum lookback rows."""
    if not changed_dates:
        return
    partition_key, n_games = _LOOKBACK_BY_MART[mart]
    df = df.select(
        [name for name in df.columns if name in (*mart.columns, *FORM_STATS)]
    )
    is_affected = F.col("game_date") >= changed_dates[0]
    lookback = top_per_group(
        df.filter(~is_affected), [partition_key], [*map(F.desc, GAME_ORDER)], n_games
    )
    dates = {
        *changed_dates,
        *collect_distinct_dates("game_date", df.filter(is_affected)),
    }
    with temporary_table(txn.spark, lookback.drop("place")) as staged_lookback:
        input_df = df.filter(is_affected).unionByName(staged_lookback)
        txn.replace_days(
            mart, dates, GOLD_TABLES[mart](lambda _: input_df).filter(is_affected)
        )

"""Integrity checks for constraints Parquet does not enforce: grain, foreign keys and totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.counting import union_all
from courtlake.operators.ranking import latest_per_key
from courtlake.schemas import (
    COUNTING_STATS,
    GAME_ORDER,
    GAMES,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    PLAYERS,
    TEAM_GAMES,
    TEAMS,
    Table,
)
from courtlake.silver.parsing import parse_latest
from courtlake.sources.tables import TableReader

# Maps each parent table to the (child table, column) pairs that reference its key.
FOREIGN_KEYS = {
    GAMES: [(PLAYER_GAMES, "game_id"), (TEAM_GAMES, "game_id")],
    PLAYERS: [(PLAYER_GAMES, "player_id")],
    TEAMS: [
        (PLAYER_GAMES, "team_id"),
        (TEAM_GAMES, "team_id"),
        (GAMES, "home_team_id"),
        (GAMES, "away_team_id"),
        (PLAYERS, "team_id"),
    ],
}

CROSS_CHECKED_STATS = ["points", "reb", "ast"]


def find_grain_violations(team_games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find stored games without exactly two team rows, and duplicate incoming natural keys."""
    is_player = f"endpoint = '{PLAYER_ENDPOINT}'"
    stored = team_games.selectExpr("'two_team_rows' AS rule", "game_id", "'' AS member")
    incoming = (
        parse_latest(snapshots)
        .filter("row_no IS NOT NULL AND reason IS NULL")
        .selectExpr(
            f"if({is_player}, 'player_key', 'team_key') AS rule",
            "game_id",
            f"string(if({is_player}, player_id, team_id)) AS member",
        )
    )
    return (
        stored.unionByName(incoming)
        .groupBy("rule", "game_id", "member")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count <> if(rule = 'two_team_rows', 2, 1)")
    )


def find_orphan_keys(reader: TableReader) -> DataFrame:
    """Find orphaned foreign keys by referencing column. IDs are aggregated before the anti join."""

    def find_orphans_for(parent: Table) -> DataFrame:
        (key,) = parent.key
        references = union_all(
            reader.read(child).selectExpr(
                f"'{child.name}.{column}' AS reference_name", f"{column} AS {key}"
            )
            for child, column in FOREIGN_KEYS[parent]
        )
        return (
            references.filter(f"{key} IS NOT NULL")
            .groupBy("reference_name", key)
            .agg(F.count("*").alias("row_count"))
            .join(reader.read(parent), key, "left_anti")
            .selectExpr("reference_name", f"string({key}) AS missing_id", "row_count")
        )

    return union_all(map(find_orphans_for, FOREIGN_KEYS))


def find_box_score_mismatches(
    team_games: DataFrame, player_games: DataFrame
) -> DataFrame:
    """Find team rows whose points, rebounds or assists differ from their players' totals."""
    join_keys = TEAM_GAMES.key
    player_totals = player_games.groupBy(join_keys).agg(
        F.count("*").alias("player_rows"),
        *[F.sum(stat).alias(f"{stat}_sum") for stat in CROSS_CHECKED_STATS],
        *[
            F.count_if(F.isnull(stat)).alias(f"{stat}_nulls")
            for stat in CROSS_CHECKED_STATS
        ],
    )
    stack_args = ", ".join(
        f"'{stat}', {stat}, {stat}_sum, {stat}_nulls" for stat in CROSS_CHECKED_STATS
    )
    unpivot_sql = f"""stack({len(CROSS_CHECKED_STATS)}, {stack_args})
        AS (stat, team_value, player_sum, null_rows)"""
    return (
        team_games.join(player_totals, join_keys, "left")
        .fillna(0, player_totals.columns[len(join_keys) :])
        .selectExpr(*join_keys, "player_rows", unpivot_sql)
        .filter("team_value <> player_sum")
        .withColumn("difference", F.expr("team_value - player_sum"))
        .select(
            *join_keys,
            "stat",
            "team_value",
            "player_sum",
            "difference",
            "player_rows",
            "null_rows",
        )
    )


def find_stale_player_teams(players: DataFrame, player_games: DataFrame) -> DataFrame:
    """Find players whose recorded team differs from their latest game's, e.g. after a backfill."""
    latest_games = latest_per_key(player_games, ["player_id"], GAME_ORDER).selectExpr(
        "player_id",
        "team_id AS latest_team_id",
        "game_id AS last_game_id",
        "game_date AS last_game_date",
    )
    return (
        players.selectExpr("player_id", "team_id AS recorded_team_id")
        .join(latest_games, "player_id")
        .filter("NOT recorded_team_id <=> latest_team_id")
    )


def find_result_mismatches(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Find team rows whose result is missing despite a known game score, or conflicts with it."""
    team_margins = games.filter("home_team_id <> away_team_id").selectExpr(
        "game_id",
        """stack(2, home_team_id, bigint(home_points) - away_points,
                    away_team_id, bigint(away_points) - home_points) AS (team_id, margin)""",
    )
    return (
        team_games.join(team_margins, TEAM_GAMES.key)
        .selectExpr(
            *TEAM_GAMES.key,
            "margin AS score_margin",
            "win",
            "plus_minus",
            "win IS NULL AND margin IS NOT NULL AS win_missing",
            "(win <> int(margin > 0)) IS TRUE AS win_conflicts",
            "(plus_minus <> margin) IS TRUE AS margin_conflicts",
        )
        .filter("win_missing OR win_conflicts OR margin_conflicts")
    )


def compute_stat_coverage(player_games: DataFrame) -> DataFrame:
    """Compute the fraction of player rows with a non-null value, per league and statistic."""
    stats = ["minutes", *COUNTING_STATS, "plus_minus"]
    return (
        player_games.groupBy("league_id")
        .agg(
            F.count("*").alias("player_rows"),
            *[F.count(stat).alias(stat) for stat in stats],
        )
        .unpivot(["league_id", "player_rows"], stats, "stat", "known_rows")
        .select("league_id", "stat", "player_rows", "known_rows")
        .withColumn("known_share", F.col("known_rows") / F.col("player_rows"))
    )

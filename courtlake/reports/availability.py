"""Data and player availability reports: point-in-time form and with/without-player splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.gold.marts import FORM_GAMES, FORM_STATS, player_history
from courtlake.operators.counting import union_all
from courtlake.operators.ranking import top_per_group
from courtlake.operators.sieve import split_by_bloom_filter
from courtlake.operators.skew import (
    dealt,
    find_hot_keys,
    salted_join,
    estimate_task_count,
)
from courtlake.schemas import GAME_ORDER, LEAGUE_DAY_KEY, TEAM_GAMES
from courtlake.silver.audit import get_successful_runs
from courtlake.sources.scratch import stage_as_parquet

# Up to this many games, scanning a player's full history once per game is cheap.
MAX_SHORT_HISTORY_GAMES = 256

_FORM_COLUMNS_SQL = ", ".join([*GAME_ORDER, *FORM_STATS])
_PLAYER_DAY_KEY = ["player_id", "game_date"]
_TEAM_KEY = ["league_id", "team_id"]
_TEAM_PLAYER_KEY = [*_TEAM_KEY, "player_id"]

# Additive aggregates over team game rows, used to derive win rate and average margin.
_AGGREGATIONS = {
    "games": "count(*)",
    "wins": "nvl(sum(win), 0)",
    "decided": "count(win)",
    "margin": "nvl(sum(plus_minus), 0)",
    "margins": "count(plus_minus)",
}
_MEANS = {"win_rate": ("wins", "decided"), "avg_margin": ("margin", "margins")}


def compute_point_in_time_form(player_games: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute form per player game from the last ten prior games loaded by noon UTC on game day.

    ``unavailable_games`` counts games in the form mart's window that are missing from that set.
    """
    load_times = (
        get_successful_runs(runs)
        .groupBy(LEAGUE_DAY_KEY)
        .agg(F.min("finished_at").alias("known_at"))
    )
    load_times = load_times.selectExpr(
        *LEAGUE_DAY_KEY, "date(known_at + INTERVAL 12 HOURS) AS known_on"
    )
    hot_day_keys = find_hot_keys(player_games, LEAGUE_DAY_KEY, ["game_id", "player_id"])

    def with_availability_date(df: DataFrame) -> DataFrame:
        usable_from_expr = "if(known_on IS NULL, NULL, greatest(game_date + 1, known_on)) AS usable_from"
        joined = salted_join(df, load_times, LEAGUE_DAY_KEY, hot_day_keys, "left")
        return joined.selectExpr(
            "player_id", *GAME_ORDER, *FORM_STATS, usable_from_expr
        )

    long_history_players = (
        player_games.groupBy("player_id")
        .count()
        .filter(F.col("count") > MAX_SHORT_HISTORY_GAMES)
    )
    long_histories, short_histories = split_by_bloom_filter(
        player_games, long_history_players.select("player_id")
    )
    by_player = dealt(
        with_availability_date(short_histories),
        ["player_id"],
        estimate_task_count(player_games),
    )
    return _form_by_array_search(by_player).union(
        _form_by_daily_scan(
            stage_as_parquet(with_availability_date(long_histories), "veterans")
        )
    )


def _form_by_array_search(player_games: DataFrame) -> DataFrame:
    """Collect each player's history into an array and search it for each game's prior games."""
    prior_games_expr = "slice(history, n + 2, size(history))"
    available_games_expr = (
        f"filter({prior_games_expr}, other -> other.usable_from <= line.game_date)"
    )
    pregame_expr = f"""inline(transform(history, (line, n) -> struct(
        line.game_id AS game_id,
        line.game_date AS game_date,
        slice({available_games_expr}, 1, {FORM_GAMES}) AS known,
        slice(history, n + 2, {FORM_GAMES}).game_id AS prior)))"""
    return _select_form_metrics(
        player_games.groupBy("player_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({_FORM_COLUMNS_SQL}, usable_from)), false) AS history"
            )
        )
        .selectExpr("player_id", pregame_expr)
        .dropna(subset=_PLAYER_DAY_KEY)
        .transform(_aggregate_available_games)
    )


def _form_by_daily_scan(player_games: DataFrame) -> DataFrame:
    """Scan histories of any length by date, tracking each player's ten latest available games.

    Each history is limited to ten games per availability date before it is collected into one
    row, so the array size is bounded by the number of dates even for a hot key.
    """
    available_games = player_games.filter("usable_from IS NOT NULL").selectExpr(
        "player_id", "usable_from AS game_date", f"struct({_FORM_COLUMNS_SQL}) AS line"
    )
    latest_per_day = top_per_group(
        available_games, _PLAYER_DAY_KEY, [F.desc("line")], FORM_GAMES
    )
    next_state_expr = f"slice(sort_array(nvl(get(so_far, 0), array()) || day, false), 1, {FORM_GAMES})"
    initial_expr = "slice(calendar.lines, 1, 0)"
    states_expr = f"aggregate(calendar.lines, {initial_expr}, (so_far, day) -> array({next_state_expr}) || so_far)"
    available_by_day = (
        union_all([latest_per_day, player_games.select(_PLAYER_DAY_KEY).distinct()])
        .groupBy(_PLAYER_DAY_KEY)
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("player_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("game_date", "lines"))).alias(
                "calendar"
            )
        )
        .selectExpr(
            "player_id",
            f"inline(arrays_zip(calendar.game_date, reverse({states_expr}))) AS (game_date, known)",
        )
    )

    history = player_history(player_games)
    with_prior = history.look_back(
        lambda window: {
            "prior": F.collect_list("game_id").over(window.rowsBetween(-FORM_GAMES, -1))
        }
    ).rows
    daily_form = _aggregate_available_games(available_by_day)
    return _select_form_metrics(
        salted_join(with_prior, daily_form, _PLAYER_DAY_KEY, history.hot)
    )


def _aggregate_available_games(rows: DataFrame) -> DataFrame:
    """Replace the ``known`` array with its game IDs (``known_ids``) and per-stat means."""
    means = [
        f"""try_divide(
            aggregate(known.{stat}, 0D, (total, value) -> total + nvl(value, 0)),
            size(array_compact(known.{stat}))) AS avg_{stat}_known"""
        for stat in FORM_STATS
    ]
    return rows.selectExpr("* EXCEPT (known)", "known.game_id AS known_ids", *means)


def _select_form_metrics(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "player_id",
        "game_id",
        "game_date",
        "bigint(size(known_ids)) AS known_games",
        *[f"avg_{stat}_known" for stat in FORM_STATS],
        "bigint(size(array_except(prior, known_ids))) AS unavailable_games",
    )


def compute_with_without_splits(
    player_games: DataFrame, team_games: DataFrame
) -> DataFrame:
    """Compute a team's record with and without each player, from their first to last game for it.

    To avoid materializing missed games, the "without" totals are derived by subtracting the
    player's games from the team's daily totals over that date range.
    """
    agg_exprs = [F.expr(expr).alias(name) for name, expr in _AGGREGATIONS.items()]
    date_bounds = F.min("game_date").alias("first_date"), F.max("game_date").alias(
        "last_date"
    )
    tenures = stage_as_parquet(
        player_games.groupBy(_TEAM_PLAYER_KEY).agg(*date_bounds), "spans"
    )
    team_days = team_games.groupBy(*_TEAM_KEY, "game_date").agg(*agg_exprs)
    hot_keys = find_hot_keys(player_games, TEAM_GAMES.key, ["player_id"])
    appearances = player_games.select(*TEAM_GAMES.key, "player_id")
    played_games = salted_join(appearances, team_games, TEAM_GAMES.key, hot_keys)
    played_days = played_games.groupBy(*_TEAM_PLAYER_KEY, "game_date").agg(*agg_exprs)
    daily_totals = union_all(
        [
            salted_join(
                tenures,
                team_days,
                _TEAM_KEY,
                find_hot_keys(tenures, _TEAM_KEY, ["player_id"]),
            ),
            tenures.join(played_days, _TEAM_PLAYER_KEY).withColumn(
                "played", F.lit(True)
            ),
            tenures.withColumn("game_date", F.col("first_date")),
        ]
    )
    sum_templates = {
        "with": "sum(if(played, {0}, 0))",
        "without": "sum(if(played, -{0}, {0}))",
    }
    metrics = [
        f"nvl({template.format('games')}, 0) AS games_{split}"
        for split, template in sum_templates.items()
    ]
    metrics += [
        f"try_divide({template.format(numerator)}, {template.format(denominator)}) AS {name}_{split}"
        for name, (numerator, denominator) in _MEANS.items()
        for split, template in sum_templates.items()
    ]
    within_tenure = daily_totals.filter("game_date BETWEEN first_date AND last_date")
    return within_tenure.groupBy(_TEAM_PLAYER_KEY).agg(*map(F.expr, metrics))

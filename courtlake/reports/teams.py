"""Team results, form and standings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtlake.gold.marts import prior_rolling_stats, team_history
from courtlake.operators.ranking import with_rank
from courtlake.operators.skew import find_hot_keys, join_group_summary, salted_join
from courtlake.schemas import LEAGUE_DAY_KEY, SIDES

TEAM_FORM_MEANS = {
    "win_rate_prior_10": "win",
    "avg_points_prior_10": "points",
    "avg_margin_prior_10": "plus_minus",
}

_LEAGUE_TEAM_KEY = ["league_id", "team_id"]

# Estimated possessions are scaled by 100 so that their sums are exact integers.
_POSSESSIONS = "(100 * (fga - oreb + tov) + 44 * fta)"
# The (numerator, denominator) expressions summed for each rate.
_RATES = {
    "pace": (_POSSESSIONS, "100"),
    "rating": ("10000 * points", _POSSESSIONS),
    "efg_pct": ("2 * fgm + fg3m", "2 * fga"),
    "tov_rate": ("100 * tov", _POSSESSIONS),
    "oreb_rate": ("oreb", "oreb + other_dreb"),
    "ft_rate": ("ftm", "fga"),
}
_RATE_INPUTS = "points fgm fga fg3m ftm fta oreb dreb tov".split()


def compute_team_performance(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute wins and average margin per league and team abbreviation, with the league's median wins."""
    team_records = (
        team_games.groupBy(_LEAGUE_TEAM_KEY)
        .agg(
            F.sum("win").alias("wins"),
            F.sum("plus_minus").alias("margin"),
            F.count("plus_minus").alias("margins"),
        )
        .join(teams.selectExpr("team_id", "team_abbreviation AS team"), "team_id")
        .groupBy("league_id", "team")
        .agg(
            F.sum("wins").alias("wins"),
            F.try_divide(F.sum("margin"), F.sum("margins")).alias("avg_margin"),
        )
        .withColumn("margin_not_negative", F.col("avg_margin") >= 0)
    )
    # The built-in median keeps one counter per distinct value, and win totals have low cardinality.
    medians = team_records.groupBy("league_id").agg(
        F.median("wins").alias("median_wins")
    )
    return join_group_summary(team_records, medians, ["league_id"])


def form(team_games: DataFrame) -> DataFrame:
    """Compute each team's streak and ten-game rolling win rate, points and margin entering each game."""

    def pregame_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            **prior_rolling_stats(window, TEAM_FORM_MEANS),
            "last_result": F.lag("win").over(window),
        }

    # A winning streak starts after the last game that was not won, and a losing streak after the
    # last that was not lost. At least one of the two starts at the current game.
    streaks = (
        team_history(team_games)
        .look_back(pregame_stats)
        .running_sum(game_no=F.lit(1))
        .running_max(
            wins_since=F.expr("if(last_result <=> 1, 0, game_no)"),
            losses_since=F.expr("if(last_result <=> 0, 0, game_no)"),
        )
    )
    return streaks.rows.selectExpr(
        "team_id",
        "game_id",
        "game_date",
        "games_prior_10",
        *TEAM_FORM_MEANS,
        "int(losses_since - wins_since) AS streak_entering",
    )


def compute_standings(team_games: DataFrame) -> DataFrame:
    """Compute every team's record and rank as of the start of each game date in its league."""
    team_window = Window.partitionBy(_LEAGUE_TEAM_KEY).orderBy("game_date")
    prior_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    pregame_records = (
        _results_on_league_dates(team_games)
        .select(
            *LEAGUE_DAY_KEY,
            "team_id",
            F.zeroifnull(F.sum("result.wins").over(prior_window)).alias("wins"),
            F.zeroifnull(F.sum("result.losses").over(prior_window)).alias("losses"),
        )
        .withColumn("win_rate", F.expr("try_divide(wins, wins + losses)"))
        .withColumn("best_first", F.expr("nvl(-win_rate, 1)"))
    )
    return with_rank(
        pregame_records, LEAGUE_DAY_KEY, "best_first", identity="team_id"
    ).rows.selectExpr(
        *LEAGUE_DAY_KEY, "team_id", "wins", "losses", "win_rate", "int(rank) AS place"
    )


def compute_efficiency(team_games: DataFrame) -> DataFrame:
    """Compute pace, points per 100 possessions and the four factors for each team.

    Only games with exactly two team rows count. 'offense' uses the team's own stats and 'defense'
    uses its opponents'. Each rate excludes rows where any of its inputs is null.
    """
    stats_sql = ", ".join(f"bigint({name}) AS {name}" for name in _RATE_INPUTS)
    team_struct = F.expr(f"struct(team_id, league_id, struct({stats_sql}) AS figures)")
    games = team_games.groupBy("game_id").agg(
        F.min(team_struct).alias("one"),
        F.max(team_struct).alias("two"),
        F.count("*").alias("sides"),
    )
    stack_rows = [
        f"'{side}', {team}.league_id, {team}.team_id, {offense}.figures, {defense}.figures.dreb"
        for offense, defense in (("one", "two"), ("two", "one"))
        for side, team in (("offense", offense), ("defense", defense))
    ]
    rate_exprs = [
        f"""try_divide(
            sum(nvl2({denominator}, {numerator}, NULL)), sum(nvl2({numerator}, {denominator}, NULL))) AS {name}"""
        for name, (numerator, denominator) in _RATES.items()
    ]
    return (
        games.filter("sides = 2")
        .selectExpr(
            f"stack(4, {', '.join(stack_rows)}) AS (side, league_id, team_id, line, other_dreb)"
        )
        .select("*", "line.*")
        .groupBy(*_LEAGUE_TEAM_KEY, "side")
        .agg(F.count("*").alias("games"), *map(F.expr, rate_exprs))
    )


def find_neutral_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Return neutral-site games between known teams. Home and away are nominal for these games."""
    enriched = neutral_games = games.filter("is_neutral = 1")
    for side in SIDES:
        join_key = [f"{side}_team_id"]
        team_lookup = teams.selectExpr(
            f"team_id AS {side}_team_id", f"team_abbreviation AS {side}_slot"
        )
        enriched = salted_join(
            enriched,
            team_lookup,
            join_key,
            find_hot_keys(neutral_games, join_key, ["game_id"]),
        )
    return enriched.select(
        "game_id",
        *LEAGUE_DAY_KEY,
        "home_slot",
        "away_slot",
        "home_points",
        "away_points",
    )


def _results_on_league_dates(team_games: DataFrame) -> DataFrame:
    """Return one row per team and league game date, with a null ``result`` if the team did not play."""
    # Both collections are bounded: at most one entry per calendar date.
    league_dates = team_games.groupBy("league_id").agg(
        F.collect_set("game_date").alias("dates")
    )
    results = (
        team_games.groupBy(*_LEAGUE_TEAM_KEY, "game_date")
        .agg(
            F.expr(
                "struct(count_if(win = 1) AS wins, count_if(win = 0) AS losses) AS result"
            )
        )
        .groupBy(_LEAGUE_TEAM_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("game_date", "result"))).alias(
                "results"
            )
        )
    )
    daily_results_sql = (
        "transform(dates, day -> struct(day AS game_date, results[day] AS result))"
    )
    # Repartition so that later steps do not inherit the join's partitioning of one task per league.
    teams = join_group_summary(
        results, league_dates, ["league_id"], "inner"
    ).repartition(*_LEAGUE_TEAM_KEY)
    return teams.selectExpr(*_LEAGUE_TEAM_KEY, f"inline({daily_results_sql})")

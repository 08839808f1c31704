"""Player scoring reports: leaderboards, recent form, and risers and fallers."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import strict_date
from courtlake.functions.numbers import rounded_ratio
from courtlake.gold.marts import FORM_GAMES, player_history, with_form
from courtlake.operators.ranking import top_per_group
from courtlake.operators.skew import find_hot_keys, salted_join
from courtlake.schemas import GAME_ORDER
from courtlake.sources.scratch import stage_as_parquet

# Appearances needed to qualify for a scoring title.
QUALIFYING_GAMES = 55

LEAGUE_PLAYER_KEY = ["league_id", "player_id"]


def rank_scoring_leaders(
    player_games: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    min_games: int = QUALIFYING_GAMES,
    top_n: int = 12,
) -> DataFrame:
    """Rank each league's top scorers by points per game.

    Rows are grouped by player name and team, so a traded player is ranked separately for each team.
    """
    total_columns = ["games", "scored_games", "total_points"]
    qualified = (
        player_games.groupBy(*LEAGUE_PLAYER_KEY, "team_id")
        .agg(
            F.count("*").alias("games"),
            F.count("points").alias("scored_games"),
            F.sum("points").alias("total_points"),
        )
        .join(players.select("player_id", "player_name"), "player_id")
        .join(teams.selectExpr("team_id", "team_abbreviation AS team"), "team_id")
        .groupBy("league_id", "player_name", "team")
        .agg(*[F.sum(name).alias(name) for name in total_columns])
        .filter(F.col("games") >= min_games)
        .withColumn("ppg", rounded_ratio("total_points", "scored_games"))
    )
    leaders = top_per_group(
        qualified, ["league_id"], [F.desc("ppg"), "player_name", "team"], top_n
    )
    return leaders.select(
        "league_id", "place", "player_name", "team", "games", "ppg", "total_points"
    )


def compute_leader_trends(
    player_games: DataFrame,
    players: DataFrame,
    min_games: int = QUALIFYING_GAMES,
    top_n: int = 5,
) -> DataFrame:
    """Compute rolling points per game for each league's top scorers, over full ten-game windows only."""
    qualified = (
        player_games.groupBy(LEAGUE_PLAYER_KEY)
        .agg(F.count("*").alias("games"), F.avg("points").alias("ppg"))
        .filter(F.col("games") >= min_games)
    )
    leaders = top_per_group(
        qualified, ["league_id"], [F.desc("ppg"), "player_id"], top_n
    )
    leaders = stage_as_parquet(
        leaders.join(players, "player_id").select(*LEAGUE_PLAYER_KEY, "player_name"),
        "leaders",
    )
    # Form spans leagues, so a leader's games in other leagues are needed too.
    history = player_history(player_games).only_keys_in(
        leaders.select("player_id").distinct()
    )
    form = with_form(history, {"rolling_ppg": "points"}).filter(
        f"games_prior_10 = {FORM_GAMES}"
    )
    return salted_join(form, leaders, LEAGUE_PLAYER_KEY, history.hot).select(
        *LEAGUE_PLAYER_KEY, "game_id", "game_date", "player_name", "rolling_ppg"
    )


def compute_form_for_date(player_games: DataFrame, game_date: date | str) -> DataFrame:
    """Compute player form for one date, using at most the ten previous games of each player."""
    game_date = strict_date(game_date)
    player_points = player_games.select(*LEAGUE_PLAYER_KEY, *GAME_ORDER, "points")
    current_games = player_points.filter(F.col("game_date") == game_date)
    history = player_history(player_points.filter(F.col("game_date") <= game_date))
    active_player_games = history.only_keys_in(
        current_games.select("player_id").distinct()
    ).rows
    prior_games = active_player_games.filter(F.col("game_date") < game_date)
    lookback_games = top_per_group(
        prior_games, ["player_id"], [*map(F.desc, GAME_ORDER)], FORM_GAMES
    )
    recent_history = replace(
        history, frame=current_games.unionByName(lookback_games.drop("place"))
    )
    return with_form(recent_history, {"avg_points_prior_10": "points"}).filter(
        F.col("game_date") == game_date
    )


def rank_scorers_by_form(
    form: DataFrame,
    players: DataFrame,
    game_date: date | str,
    min_prior_games: int = 2,
    top_n: int = 8,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Rank each league's top scorers by form entering ``game_date``, with their points on that date.

    If the form mart is not materialized, pass its source rows as ``lines`` to detect skewed
    player keys from those instead.
    """
    date_filter = F.col("game_date") == strict_date(game_date)
    hot_key_source = form if lines is None else lines
    hot_keys = find_hot_keys(
        hot_key_source.filter(date_filter), ["player_id"], ["game_id"]
    )
    qualified = form.filter(date_filter & (F.col("games_prior_10") >= min_prior_games))
    scorers = salted_join(
        qualified, players.select("player_id", "player_name"), ["player_id"], hot_keys
    )
    order_by = [F.desc("avg_points_prior_10"), "player_id", "game_id"]
    return top_per_group(scorers, ["league_id"], order_by, top_n).select(
        "league_id",
        "place",
        "player_id",
        "game_id",
        "player_name",
        "games_prior_10",
        # Safe to round: a mean of up to ten integers only ties at .25 or .75, both exact as doubles.
        F.round("avg_points_prior_10", 1).alias("avg_pts_entering"),
        F.col("points").alias("pts_that_night"),
    )


def find_risers_and_fallers(
    player_games: DataFrame, players: DataFrame, game_date: date | str, top_n: int = 8
) -> DataFrame:
    """Find each league's largest scoring increases and decreases entering ``game_date``.

    Compares each player's last ten games with the ten before them.
    """
    scored_games = player_games.filter(
        (F.col("game_date") < strict_date(game_date)) & F.isnotnull("points")
    )
    changes = (
        top_per_group(
            scored_games,
            LEAGUE_PLAYER_KEY,
            [F.desc(c) for c in GAME_ORDER],
            2 * FORM_GAMES,
        )
        .groupBy(LEAGUE_PLAYER_KEY)
        .agg(
            F.count("*").alias("games"),
            F.expr(f"sum(points) FILTER (WHERE place <= {FORM_GAMES}) AS recent"),
            F.expr(f"sum(points) FILTER (WHERE place > {FORM_GAMES}) AS earlier"),
        )
        .filter(f"games = {2 * FORM_GAMES} AND recent <> earlier")
        .withColumn("direction", F.expr("if(recent > earlier, 'up', 'down')"))
    )
    order_by = [F.expr("abs(recent - earlier)").desc(), "player_id"]
    return (
        top_per_group(changes, ["league_id", "direction"], order_by, top_n)
        .join(players, "player_id", "left")
        .selectExpr(
            "league_id",
            "direction",
            "place",
            "player_id",
            "player_name",
            f"recent / {FORM_GAMES} AS recent_ppg",
            f"earlier / {FORM_GAMES} AS earlier_ppg",
            f"(recent - earlier) / {FORM_GAMES} AS change",
        )
    )

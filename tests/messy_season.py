"""Generate a small, seeded synthetic season with a wide range of data quality issues.

The data is skewed: one team, one player and one league each account for about a third of the
rows in their table. Payloads are intentionally corrupted.
"""

import hashlib
import random
from datetime import date, timedelta
from itertools import product

from courtlake import schemas
from courtlake.schemas import COUNTING_STATS, ENDPOINTS, PLAYER_ENDPOINT, Table
from tests import builders
from tests.builders import HEADERS, later, morning_after

HOT_TEAM, HOT_PLAYER = 7_000_000_000, 9_000_000
LEAGUES = (1, 2, 3)
PLAYER_NAMES = [
    "Ari Quill",
    "Ari Quill ",
    "Zoë Fenn",
    "Zoë Fenn",
    'Bo "Ox" Reed, Jr.',
    "李 [2]",
]
REJECT_REASONS = ["negative points: -1", "negative points: -2", "short", "Short ", ":"]

EDGE_CASE_STRINGS = ["", "n/a", " 7 ", "+7", "4.5"]
EDGE_CASE_CELLS = [
    None,
    None,
    *EDGE_CASE_STRINGS,
    7.75,
    -3,
    "-2",
    2**31,
    True,
    [1, 2],
    {"a": 1},
]
MALFORMED_ROWS = [None, [], ["22025", 5], 7, "oops", "[1, 2]"]
MALFORMED_PAYLOADS = [
    '{"message": "busy"}',
    '{"resultSets": []}',
    '{"resultSets": [{"he',
    "[]",
    "",
]


def generate_messy_tables() -> dict[Table, list[dict]]:
    rng = random.Random(5)
    tables = _generate_fact_tables(rng)
    teams = sorted({row["team_id"] for row in tables[schemas.TEAM_GAMES]})
    players = sorted({row["player_id"] for row in tables[schemas.PLAYER_GAMES]})
    tables[schemas.TEAMS] = [
        {
            "team_id": team,
            "team_abbreviation": rng.choice(["OTT", "ott", "ELK", "YAK", "FOX"]),
        }
        for team in teams[1:]
    ]
    tables[schemas.PLAYERS] = [
        {
            "player_id": player,
            "player_name": rng.choice(PLAYER_NAMES),
            "team_id": rng.choice([None, *teams]),
        }
        for player in players[1:]
    ]
    snapshots = tables[schemas.SNAPSHOTS] = _generate_snapshots(
        rng, tables[schemas.GAMES]
    )
    tables[schemas.RESPONSES] = _generate_responses(rng, tables[schemas.GAMES])
    return tables | _generate_control_tables(rng, snapshots)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _generate_fact_tables(rng: random.Random) -> dict[Table, list[dict]]:
    games, team_games, player_games = [], [], {}
    for index in range(700):
        league = rng.choice(LEAGUES)
        day = later(rng.randrange(-60, 65))
        game_id = f"{index // 2:0{3 + index % 2}d}"
        home, away, extra_team = rng.sample(range(10 * league, 10 * league + 5), 3)
        away = rng.choice([away, HOT_TEAM, HOT_TEAM])
        is_neutral = int(rng.random() < 0.1)
        scores = {
            f"{side}_points": _maybe_null(rng, rng.randrange(70, 90))
            for side in ("home", "away")
        }
        if rng.random() < 0.95:
            recorded_away = home if index % 97 == 0 else away
            columns = {"league_id": league, "is_neutral": is_neutral, **scores}
            games.append(
                builders.make_game(game_id, home, recorded_away, day, **columns)
            )
        for team in [home, away, extra_team][: rng.choice([0, 1, 3, *[2] * 20])]:
            shared_columns = {
                "league_id": rng.choice([league] * 30 + [4]),
                "game_date": day + timedelta(rng.choice([0] * 30 + [-1, 2])),
            }
            result = {
                "is_home": int(team == home and not is_neutral),
                "win": _maybe_null(rng, index % 2),
            }
            team_games.append(
                builders.make_team_game(
                    game_id,
                    team,
                    **shared_columns,
                    **result,
                    **_generate_box_score_stats(rng),
                )
            )
            for player in [team * 10, team * 10 + rng.randrange(4), HOT_PLAYER]:
                minutes = _maybe_null(rng, rng.choice([0.0, 12.25, 20.33, 31.5, 38.17]))
                columns = {
                    "team_id": team,
                    "minutes": minutes,
                    **shared_columns,
                    **_generate_box_score_stats(rng),
                }
                player_games[game_id, player] = builders.make_player_game(
                    game_id, player, **columns
                )
    return {
        schemas.GAMES: games,
        schemas.TEAM_GAMES: team_games,
        schemas.PLAYER_GAMES: list(player_games.values()),
    }


def _generate_box_score_stats(rng: random.Random) -> dict:
    counts = {name: _maybe_null(rng, rng.randrange(-1, 25)) for name in COUNTING_STATS}
    return {**counts, "plus_minus": _maybe_null(rng, float(rng.randrange(-15, 16)))}


def _generate_log_payload(
    rng: random.Random, endpoint: str, games: list[dict], keep_dates: bool = False
) -> str:
    rows = []
    for game in games:
        date_format = rng.choice(["%Y-%m-%d", "%b %d, %Y", "%m/%d/%Y"])
        for team, matchup in (
            (game["home_team_id"], "A vs. B"),
            (game["away_team_id"], "B @ A"),
        ):
            for player in (
                [team * 10, HOT_PLAYER] if endpoint == PLAYER_ENDPOINT else [None]
            ):
                date_offset = timedelta(0 if keep_dates else rng.choice([0] * 12 + [1]))
                row = builders.make_log_row(
                    GAME_ID=game["game_id"],
                    GAME_DATE=(game["game_date"] + date_offset)
                    .strftime(date_format)
                    .upper(),
                    TEAM_ID=rng.choice([team, str(team)]),
                    PLAYER_ID=player,
                    PLAYER_NAME=rng.choice(PLAYER_NAMES),
                    MATCHUP="A @ B" if game["is_neutral"] else matchup,
                    MIN=rng.choice(["12:75", "7:20", 31, "18.5", ""]),
                    PTS=rng.randrange(40),
                )
                if rng.random() < 0.35:
                    corrupt_column = rng.choice(
                        ["PTS", "PLAYER_ID", "GAME_ID", *HEADERS[endpoint]]
                    )
                    row[corrupt_column] = rng.choice(EDGE_CASE_CELLS)
                rows += [row] * rng.choice([1] * 12 + [2])
    rows += rng.sample(MALFORMED_ROWS, rng.choice([0, 0, 0, 1]))
    headers = rng.sample(HEADERS[endpoint], len(HEADERS[endpoint])) + rng.choice(
        [[], ["PTS", "X"]]
    )
    payload = builders.payload(
        headers, rows, rng.choice([(), (), (), ({"rowSet": [[1]]}, 5)])
    )
    schema_drift = rng.choice(
        [('"TOV"', '"TO"'), ('"PTS"', '"points"'), *[("", "")] * 10]
    )
    return payload.replace(*schema_drift)


def _generate_daily_log_payload(
    rng: random.Random, endpoint: str, games: list[dict], league: int, day: date
) -> str:
    daily_games = [
        game
        for game in games
        if (game["league_id"], game["game_date"]) == (league, day)
    ]
    new_game = builders.make_game(
        f"new{day.day // 2}", 10 * league, 10 * league + 1, day
    )
    payload = _generate_log_payload(
        rng, endpoint, daily_games + [new_game] * rng.randrange(2)
    )
    return rng.choice(
        [rng.choice([*MALFORMED_PAYLOADS, payload + "]}"]), *[payload] * 12]
    )


def _list_partition_keys(day_offsets: range) -> list[tuple[int, date, str]]:
    return list(product(LEAGUES, map(later, day_offsets), ENDPOINTS))


def _generate_snapshots(rng: random.Random, games: list[dict]) -> list[dict]:
    return [
        builders.make_snapshot(
            endpoint,
            _generate_daily_log_payload(rng, endpoint, games, league, day),
            day,
            league,
            n,
        )
        for league, day, endpoint in _list_partition_keys(range(-3, 10))
        for n in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 3]))
    ]


def _generate_responses(rng: random.Random, games: list[dict]) -> list[dict]:
    response_specs = [(4, builders.SEASON, later(0), PLAYER_ENDPOINT, None)]
    for league, day, endpoint in _list_partition_keys(range(-1, 3)) * 2:
        payload = _maybe_null(
            rng, _generate_daily_log_payload(rng, endpoint, games, league, day)
        )
        response_specs.append((league, builders.SEASON, day, endpoint, payload))
    for league in range(1, 7):
        for season in ("2024-25", builders.SEASON):
            season_games = games[league * 10 + rng.randrange(3) :][
                : rng.choice([0, 6, 6, 6])
            ]
            for endpoint in ENDPOINTS * rng.choice([1, 2]):
                payload = _generate_log_payload(
                    rng,
                    endpoint,
                    season_games[rng.choice([0] * 6 + [1]) :],
                    keep_dates=True,
                )
                response_specs.append(
                    (league, season, None, endpoint, _maybe_null(rng, payload))
                )
    responses = []
    for response_id, (league, season, day, endpoint, payload) in zip(
        rng.sample(range(999), 999), response_specs
    ):
        fetched_at = morning_after(day or later(0), rng.choice([0, 0.001, 1500]))
        columns = {"league_id": league, "season": season, "fetched_at": fetched_at}
        delivery_count = rng.choice([1, 1, 3])
        responses += [
            builders.make_response(response_id, endpoint, payload, day, **columns)
        ] * delivery_count
    return responses


def _generate_control_tables(
    rng: random.Random, snapshots: list[dict]
) -> dict[Table, list[dict]]:
    """Generate manifest, reject and audit rows only partly consistent with the snapshots."""
    manifest, rejects, runs = [], [], []
    for index, snapshot in enumerate(rng.choices(snapshots, k=300)):
        content = snapshot["payload"].encode()
        day = snapshot["game_date"]
        timestamp = morning_after(day, rng.choice([-1, 0, 0, 1200, 3000]))
        file_metadata = {
            "sha256": hashlib.sha256(rng.choice([content] * 8 + [b""])).hexdigest(),
            "byte_count": len(content) + rng.choice([0] * 8 + [1]),
            "record_count": rng.choice([0, 2, 4, 4, 8]),
        }
        manifest.append(
            {**snapshot, **file_metadata, "line_no": index, "ingested_at": timestamp}
        )
        if rng.random() < 0.4:
            reason = rng.choice(REJECT_REASONS)
            reject = {
                "reject_id": index,
                "run_id": "r",
                "reason": reason,
                "rejected_at": timestamp,
            }
            rejects.append({**snapshot, **reject, "game_date": _maybe_null(rng, day)})
        if rng.random() < 0.3:
            run = {
                "run_id": f"run{index}",
                "logical_date": day,
                "started_at": timestamp,
                "finished_at": _maybe_null(
                    rng, timestamp + timedelta(seconds=rng.uniform(-1, 9))
                ),
                "status": rng.choice(
                    ["success", "success", "failed", "running", "Success"]
                ),
                "rows_loaded": _maybe_null(rng, index),
            }
            runs.append({**snapshot, **run})
    return {schemas.MANIFEST: manifest, schemas.REJECTS: rejects, schemas.RUNS: runs}

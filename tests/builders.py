"""Test data builders. All leagues, teams, players and statistics are synthetic."""

import json
from datetime import date, datetime, time, timedelta

from courtlake.schemas import COUNTING_STATS, PLAYER_ENDPOINT, TEAM_ENDPOINT

DAY = date(2026, 1, 10)
SEASON = "2025-26"

# Player and team game log headers, in the order the API returns them.
PLAYER_HEADERS = (
    """SEASON_ID PLAYER_ID PLAYER_NAME TEAM_ID TEAM_ABBREVIATION TEAM_NAME GAME_ID
    GAME_DATE MATCHUP WL MIN FGM FGA FG_PCT FG3M FG3A FG3_PCT FTM FTA FT_PCT OREB DREB REB AST STL
    BLK TOV PF PTS PLUS_MINUS""".split()
)
TEAM_HEADERS = [header for header in PLAYER_HEADERS if not header.startswith("PLAYER_")]
HEADERS = {PLAYER_ENDPOINT: PLAYER_HEADERS, TEAM_ENDPOINT: TEAM_HEADERS}


def later(days: int) -> date:
    return DAY + timedelta(days)


def morning_after(day: date, minutes: float = 0) -> datetime:
    return datetime.combine(day, time(4)) + timedelta(days=1, minutes=minutes)


def make_log_row(day: date = DAY, **overrides) -> dict:
    """Build a valid game log row for either endpoint, keyed by header."""
    return {
        **dict.fromkeys(PLAYER_HEADERS, 1),
        "SEASON_ID": "22025",
        "PLAYER_NAME": "Ari Quill",
        "TEAM_ABBREVIATION": "OTT",
        "TEAM_NAME": "Harbour Otters",
        "GAME_ID": "007",
        "GAME_DATE": day.isoformat(),
        "MATCHUP": "OTT vs. ELK",
        "WL": "W",
        "MIN": "30:00",
        **overrides,
    }


def make_game_logs(
    game_id: str = "007", day: date = DAY, points: int = 30
) -> dict[str, list[dict]]:
    """Build valid player and team logs for one game in which team 1 beats team 2 at home."""
    home = {"GAME_ID": game_id, "TEAM_ID": 1}
    away = {
        "GAME_ID": game_id,
        "TEAM_ID": 2,
        "TEAM_ABBREVIATION": "ELK",
        "MATCHUP": "ELK @ OTT",
    }
    return {
        PLAYER_ENDPOINT: [
            make_log_row(day, **home, PLAYER_ID=11, PTS=points),
            make_log_row(day, **away, PLAYER_ID=21, PTS=12, PLAYER_NAME="Bo Reed"),
        ],
        TEAM_ENDPOINT: [
            make_log_row(day, **home, PTS=88),
            make_log_row(day, **away, PTS=80, WL="L"),
        ],
    }


def payload(headers: list[str], rows: list, extra_sets: tuple = ()) -> str:
    """Build a JSON response body. Dict rows become lists in header order; others pass through."""
    row_set = [
        [row.get(key) for key in headers] if isinstance(row, dict) else row
        for row in rows
    ]
    game_log = {"headers": headers, "name": "GameLog", "rowSet": row_set}
    parameters = {"DateFrom": "", "DateTo": "", "Season": SEASON}
    body = {
        "parameters": parameters,
        "resource": "gamelog",
        "resultSets": [game_log, *extra_sets],
    }
    return json.dumps(body, ensure_ascii=False)


def make_snapshot(
    endpoint: str,
    content: list | str,
    day: date = DAY,
    league_id: int = 1,
    version: int = 0,
) -> dict:
    """Build a snapshot from rows, using the endpoint's default headers, or from a raw payload."""
    partition_path = (
        f"league_id={league_id}/season={SEASON}/endpoint={endpoint}/game_date={day}"
    )
    return {
        "file_path": f"{partition_path}/snapshot-{version:04d}.json",
        "league_id": league_id,
        "season": SEASON,
        "endpoint": endpoint,
        "game_date": day,
        "written_at": morning_after(day, version),
        "payload": (
            payload(HEADERS[endpoint], content)
            if isinstance(content, list)
            else content
        ),
    }


def snapshots(logs: dict[str, list], day: date = DAY, **kwargs) -> list[dict]:
    return [
        make_snapshot(endpoint, rows, day, **kwargs) for endpoint, rows in logs.items()
    ]


def make_response(
    response_id: int,
    endpoint: str,
    content: list | str | None,
    day: date | None = DAY,
    **overrides,
) -> dict:
    """Build a response for one day, or for the whole season if ``day`` is None."""
    return {
        "response_id": response_id,
        "league_id": 1,
        "season": SEASON,
        "endpoint": endpoint,
        "game_date": day,
        "fetched_at": morning_after(day or DAY),
        "payload": (
            payload(HEADERS[endpoint], content)
            if isinstance(content, list)
            else content
        ),
        **overrides,
    }


def make_player_game(
    game_id: str, player_id: int = 11, day: date = DAY, **overrides
) -> dict:
    defaults = {
        "team_id": 1,
        "league_id": 1,
        "minutes": 30.0,
        **dict.fromkeys(COUNTING_STATS, 1),
    }
    return {
        **defaults,
        "game_id": game_id,
        "player_id": player_id,
        "game_date": day,
        **overrides,
    }


def make_team_game(
    game_id: str, team_id: int = 1, day: date = DAY, **overrides
) -> dict:
    defaults = {"league_id": 1, "is_home": 1, "win": 1, "points": 88}
    return {
        **defaults,
        "game_id": game_id,
        "team_id": team_id,
        "game_date": day,
        **overrides,
    }


def make_game(
    game_id: str, home: int = 1, away: int = 2, day: date = DAY, **overrides
) -> dict:
    defaults = {"league_id": 1, "season": SEASON, "is_neutral": 0}
    teams = {
        "home_team_id": home,
        "away_team_id": away,
        "home_points": 88,
        "away_points": 80,
    }
    return {**defaults, **teams, "game_id": game_id, "game_date": day, **overrides}


def make_manifest_entry(
    line_no: int, endpoint: str, record_count: int = 0, day: date = DAY
) -> dict:
    defaults = {"league_id": 1, "season": SEASON, "ingested_at": morning_after(day)}
    keys = {"line_no": line_no, "endpoint": endpoint, "game_date": day}
    return {**defaults, **keys, "record_count": record_count}


def make_load_run(day: date = DAY, minutes: float = 0, **overrides) -> dict:
    """Build a successful run that starts and ends ``minutes`` after the day's snapshot writes."""
    ts = morning_after(day, minutes)
    defaults = {"run_id": str(ts), "league_id": 1, "status": "success"}
    return {
        **defaults,
        "logical_date": day,
        "started_at": ts,
        "finished_at": ts,
        **overrides,
    }


def make_reject(endpoint: str = PLAYER_ENDPOINT, day: date | None = DAY) -> dict:
    return {
        "reject_id": 1,
        "league_id": 1,
        "endpoint": endpoint,
        "game_date": day,
        "reason": "bad",
    }


def make_player(player_id: int, team_id: int | None = None) -> dict:
    return {"player_id": player_id, "player_name": f"P{player_id}", "team_id": team_id}


def make_consecutive_player_games(
    player_id: int, points: list, day_offset: int = 0, **overrides
) -> list[dict]:
    """Build one player's game rows on consecutive days, with sequential game IDs."""
    return [
        make_player_game(
            f"{i:02d}", player_id, later(day_offset + i), points=pts, **overrides
        )
        for i, pts in enumerate(points)
    ]

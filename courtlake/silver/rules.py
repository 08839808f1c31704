"""Required fields and row-level validation rules for the player and team game logs."""

from collections.abc import Sequence
from dataclasses import dataclass

from courtlake.bronze.documents import cell
from courtlake.functions import cells
from courtlake.schemas import COUNTING_STATS, PLAYER_ENDPOINT, TEAM_ENDPOINT


@dataclass(frozen=True)
class Field:
    """A required field, with its source header, target column and parser."""

    header: str
    column: str
    form: cells.CellParser
    nullable: bool = True

    @property
    def value(self) -> str:
        """SQL expression for the cell's typed value."""
        return self.form(cell(self.header))

    @property
    def is_faulty(self) -> str:
        """SQL predicate for a cell that is missing, unparseable, or null in a non-nullable field."""
        if not self.nullable:
            return f"{self.column} IS NULL"
        is_explicit_null = cells.is_null_value(self.form, cell(self.header))
        return f"{self.column} IS NULL AND ({is_explicit_null}) IS NOT TRUE"


@dataclass(frozen=True)
class GameLog:
    """Validation rules for one endpoint's game log.

    An invalid row is attributed to its first failing field. Keys are checked first, then the
    headers in ``charged_next``, then the remaining fields in declaration order.
    """

    endpoint: str
    fields: Sequence[Field]
    key_headers: Sequence[str]
    charged_next: Sequence[str]
    unused_headers: Sequence[str]
    allows_negative_points: bool

    @property
    def required_headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def expected_headers(self) -> list[str]:
        return [*self.required_headers, *self.unused_headers]

    def faults(self) -> dict[str, str]:
        """Map each header to the SQL predicate that flags its cell as invalid, in priority order."""
        checks = {field.header: field.is_faulty for field in self.fields}
        checks["GAME_ID"] += " OR game_id = ''"
        if not self.allows_negative_points:
            checks["PTS"] += " OR points < 0"
        return {
            header: checks[header]
            for header in (*self.key_headers, *self.charged_next, *checks)
        }

    @property
    def reason(self) -> str:
        """SQL expression for an invalid row's rejection reason."""
        keys = [cell(header) for header in self.key_headers]
        return f"""CASE
            WHEN {" OR ".join(f"{key} IS NULL" for key in keys)} THEN 'malformed row'
            WHEN {" OR ".join(map(cells.is_blank, keys))}
            THEN 'missing {" or ".join(self.key_headers)}'
            WHEN points < 0 AND NOT {self.allows_negative_points} THEN 'negative points: ' || points
            ELSE 'malformed row' END"""


_GAME_ID = Field("GAME_ID", "game_id", cells.text, nullable=False)
_TEAM_ID = Field("TEAM_ID", "team_id", cells.identifier, nullable=False)
_TEAM_NAME = Field("TEAM_NAME", "team_name", cells.text)
_GAME_DATE = Field("GAME_DATE", "game_date", cells.calendar_date, nullable=False)
_STATISTICS = [
    *[
        Field("PTS" if name == "points" else name.upper(), name, cells.count)
        for name in COUNTING_STATS
    ],
    Field("PLUS_MINUS", "plus_minus", cells.number),
]
_PERCENTAGES = ["FG_PCT", "FG3_PCT", "FT_PCT"]

PLAYER_LOG = GameLog(
    PLAYER_ENDPOINT,
    fields=[
        _GAME_ID,
        Field("PLAYER_ID", "player_id", cells.identifier, nullable=False),
        Field("PLAYER_NAME", "player_name", cells.text, nullable=False),
        _TEAM_ID,
        Field("TEAM_ABBREVIATION", "team_abbreviation", cells.text),
        _TEAM_NAME,
        _GAME_DATE,
        Field("MIN", "minutes", cells.minutes),
        *_STATISTICS,
    ],
    key_headers=["PLAYER_ID", "GAME_ID"],
    charged_next=["PTS"],
    unused_headers=["SEASON_ID", "MATCHUP", "WL", *_PERCENTAGES],
    allows_negative_points=False,
)

TEAM_LOG = GameLog(
    TEAM_ENDPOINT,
    fields=[
        _GAME_ID,
        _TEAM_ID,
        Field("TEAM_ABBREVIATION", "team_abbreviation", cells.text, nullable=False),
        _TEAM_NAME,
        Field("SEASON_ID", "season_id", cells.text),
        _GAME_DATE,
        Field("MATCHUP", "is_home", cells.home_flag),
        Field("WL", "win", cells.win_flag),
        *_STATISTICS,
    ],
    key_headers=["GAME_ID", "TEAM_ID"],
    charged_next=["MATCHUP", "WL"],
    unused_headers=["MIN", *_PERCENTAGES],
    allows_negative_points=True,
)

BOTH_LOGS = (PLAYER_LOG, TEAM_LOG)

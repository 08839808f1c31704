"""Parse game-log cells into typed values.

Each parser takes a SQL expression for the cell's raw JSON and returns a SQL expression for the
parsed value, which is null if the cell is missing or has an unsupported format.
"""

from collections.abc import Callable

from courtlake.functions.payloads import unescape_json_string

CellParser = Callable[[str], str]

# Supported string formats for numbers and playing time, including the JSON quotes.
_INTEGER_PATTERN = '^" *[+-]?[0-9]+ *"$'
_DECIMAL_PATTERN = '^" *[+-]?[0-9]+([.][0-9]+)? *"$'
_DURATION_PATTERN = '^"[0-9]+:[0-9]+"$'

# The three date formats used by the source API: 2026-01-09, JAN 09, 2026 and 01/09/2026.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = f'^"{_YEAR_PATTERN}-[0-9][0-9]?-[0-9][0-9]?"$'
_NAMED_MONTH_DATE_PATTERN = f'^"[A-Za-z]{{3}} [0-9][0-9]?, {_YEAR_PATTERN}"$'
_MONTH_FIRST_DATE_PATTERN = f'^"[0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN}"$'


def count(cell: str) -> str:
    """Parse a 32-bit integer from a number (truncating any fraction) or a signed integer string."""
    return _parse_integer(cell, "int")


def identifier(cell: str) -> str:
    """Parse a 64-bit integer using the same rules as ``count``."""
    return _parse_integer(cell, "bigint")


def number(cell: str) -> str:
    """Parse a double from a number or a plain decimal string."""
    return f"""CASE
        WHEN {cell} = 'null' THEN NULL
        WHEN NOT {_is_json_string(cell)} THEN try_cast({cell} AS double)
        WHEN {cell} RLIKE '{_DECIMAL_PATTERN}' THEN double({_strip_quotes(cell)}) END"""


def minutes(cell: str) -> str:
    """Parse minutes played from an "MM:SS" string (rounded to two decimals) or any ``number``."""
    mins, secs = (
        f"double(substring_index({_strip_quotes(cell)}, ':', {n}))" for n in (1, -1)
    )
    decimal_minutes = f"rint(100 * {mins} + 100 * {secs} / 60) / 100"
    return f"if({cell} RLIKE '{_DURATION_PATTERN}', {decimal_minutes}, {number(cell)})"


def calendar_date(cell: str) -> str:
    """Parse a valid date in one of the three supported formats."""
    unquoted = _strip_quotes(cell)
    return f"""CASE
        WHEN {cell} RLIKE '{_ISO_DATE_PATTERN}' THEN try_cast({unquoted} AS date)
        WHEN {cell} RLIKE '{_NAMED_MONTH_DATE_PATTERN}' THEN try_to_date({unquoted}, 'MMM d, yyyy')
        WHEN {cell} RLIKE '{_MONTH_FIRST_DATE_PATTERN}' THEN try_to_date({unquoted}, 'M/d/yyyy') END"""


def text(cell: str) -> str:
    """Decode a JSON string, or return a number's literal text."""
    return f"""CASE
        WHEN {_is_json_string(cell)}
        THEN if(contains({cell}, r'\\'), {unescape_json_string(cell)}, {_strip_quotes(cell)})
        WHEN {cell} RLIKE '^[-0-9]' THEN {cell} END"""


def home_flag(cell: str) -> str:
    """Return 1 for a home matchup ("A vs. B"), and 0 for "A @ B", other text or a JSON null."""
    return f"if({cell} = 'null', 0, int(contains({text(cell)}, 'vs.')))"


def win_flag(cell: str) -> str:
    """Return 1 for "W" and 0 for any other text."""
    return f"int({text(cell)} = 'W')"


def is_blank(cell: str) -> str:
    """Check whether the cell is a JSON null or an empty string."""
    return f"""{cell} IN ('null', '""')"""


def is_null_value(parser: CellParser, cell: str) -> str:
    """Check whether the cell is an explicit null for ``parser``, rather than a parse failure."""
    return is_blank(cell) if parser is minutes else f"{cell} = 'null'"


def _parse_integer(cell: str, sql_type: str) -> str:
    # Failed casts throw costly exceptions, so each common format has a branch whose cast succeeds.
    return f"""CASE
        WHEN {cell} = 'null' THEN NULL
        WHEN {_is_json_string(cell)}
        THEN if({cell} RLIKE '{_INTEGER_PATTERN}', try_cast({_strip_quotes(cell)} AS {sql_type}), NULL)
        WHEN NOT (contains({cell}, 'e') OR contains({cell}, 'E'))
        THEN try_cast(substring_index({cell}, '.', 1) AS {sql_type})
        WHEN abs(try_cast({cell} AS double)) < 0.5D THEN 0
        ELSE try_cast(try_cast({cell} AS decimal(38, 19)) AS {sql_type}) END"""


def _is_json_string(cell: str) -> str:
    return f"""startswith({cell}, '"')"""


def _strip_quotes(cell: str) -> str:
    return f"""btrim({cell}, '"')"""

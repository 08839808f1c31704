"""SQL expression builders for parsing response payloads into rows and cells.

A payload is a JSON string of the form ``{"parameters": {...}, "resultSets": [{"headers": [...],
"rowSet": [[...], ...]}, ...]}``. It is parsed one level at a time, so a schema mismatch in one part
does not affect the others. Rows and cells are returned as compact JSON strings.

By default, ``from_json`` unquotes strings, making them indistinguishable from numbers or arrays,
and reformats numbers by converting them to doubles. To prevent this, type markers are added before
parsing: the string ``"abc"`` becomes ``"#abc"``, and the number ``12.50`` becomes ``"12.50#"``.
"""

from collections.abc import Sequence

# Spark's JSON readers reject string values over 20 MB unless the limit is raised.
MAX_TEXT_LENGTH = 2**31 - 1

_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '{MAX_TEXT_LENGTH}')"""

_BODY_SCHEMA = "`#resource` string, `#parameters` string, `#resultSets` array<string>"
_RESULT_SET_SCHEMA = "`#name` string, `#headers` array<string>, `#rowSet` array<string>"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches any number other than a short integer, unless it appears in an object key position.
_LOSSY_NUMBER_PATTERN = r"(?=-?\d++[.eE]|-?\d{19}|-0)-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
# Matches one cell of a flat row: a quoted string with escapes, or anything up to the next comma.
_FLAT_CELL_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"|[^,\[\]]++'


def document(payload: str) -> str:
    """Parse a payload into a struct, or null if it is not exactly one complete JSON object.

    The struct contains the ``headers`` and ``raw_rows`` of the first result set and the
    ``record_count`` across all result sets. The first set's ``name`` and the payload's ``resource``
    and ``parameters`` keep their type markers for use by ``build_daily_payload``.
    """
    result_sets = f"transform(body.`#resultSets`, one -> {_parse_json_object('one', _RESULT_SET_SCHEMA)})"
    header = f"if(startswith(header, '#'), substr(header, 2), {_strip_non_string_markers('header')})"
    fields = f"""struct(
        body.`#resource` AS resource,
        body.`#parameters` AS parameters,
        get(sets, 0).`#name` AS name,
        transform(get(sets, 0).`#headers`, header -> {header}) AS headers,
        transform(get(sets, 0).`#rowSet`, row -> {_strip_markers('row')}) AS raw_rows,
        aggregate(sets, 0L, (n, one) -> n + nvl(array_size(one.`#rowSet`), 0)) AS record_count)"""
    parsed = _let(
        "body", _parse_json("list[0]", _BODY_SCHEMA), _let("sets", result_sets, fields)
    )

    # Spark ignores content after the first JSON value, so wrap the payload in an array with its
    # hash as a sentinel. If there is trailing content, the sentinel is not the second element.
    sentinel = f"string(xxhash64({payload}))"
    wrapped = _parse_json(
        f"concat('[', {_add_markers(payload)}, ',', {sentinel}, ']')", "array<string>"
    )
    is_complete = f"startswith(get(list, 0), '{{') AND get(list, 1) = {sentinel}"
    return _let("list", wrapped, f"if({is_complete}, {parsed}, NULL)")


def build_daily_payload(document: str, raw_rows: str, day: str) -> str:
    """Build a single-day payload containing ``raw_rows``, with both date parameters set to ``day``."""
    params = f"map_entries({_parse_json_object(f'{document}.parameters', 'map<string, string>')})"
    non_date_params = f"""transform(
        filter({params}, entry -> entry.key NOT IN ('#DateFrom', '#DateTo')),
        entry -> ',' || {_strip_markers('entry.key')} || ':' || {_strip_markers('entry.value')})"""
    return f"""concat(
        '{{"parameters":{{"DateFrom":"', {day}, '","DateTo":"', {day}, '"', concat_ws('', {non_date_params}),
        '}},"resource":', {_strip_markers(f'{document}.resource')},
        ',"resultSets":[{{"headers":', to_json({document}.headers),
        ',"name":', {_strip_markers(f'{document}.name')},
        ',"rowSet":[', array_join({raw_rows}, ','), ']}}]}}')"""


def is_readable(document: str) -> str:
    """Check that the first result set has both a header array and a row array."""
    return f"({document}.headers IS NOT NULL AND {document}.raw_rows IS NOT NULL)"


def header_positions(document: str, headers: Sequence[str]) -> str:
    """Return the zero-based index of each header's last occurrence, or null if it is missing."""
    header_literals = ", ".join(f"'{header}'" for header in headers)
    last_index = (
        "array_size(backwards) - int(nullif(array_position(backwards, header), 0))"
    )
    positions = f"transform(array({header_literals}), header -> {last_index})"
    return _let("backwards", f"reverse({document}.headers)", positions)


def split_on_commas(row: str) -> str:
    """Strip the row's enclosing brackets and split it on every comma."""
    return f"split(substr({row}, 2, length({row}) - 2), ',')"


def extract_cells(row: str, parts: str) -> str:
    """Extract the row's cells as JSON strings, or null if the row is not an array.

    Reuses ``parts``, the output of ``split_on_commas``, unless a cell contains a comma.
    """
    return f"""CASE
        WHEN array_size({parts}) = json_array_length({row}) THEN {parts}
        WHEN NOT startswith({row}, '[') THEN NULL
        WHEN contains(substr({row}, 2), '[') OR contains({row}, '{{')
        THEN transform({_parse_json(_add_markers(row), "array<string>")}, value -> {_strip_markers("value")})
        ELSE regexp_extract_all({row}, r'{_FLAT_CELL_PATTERN}', 0) END"""


def unescape_json_string(quoted: str) -> str:
    """Decode a quoted JSON string literal."""
    return _parse_json(f"'[' || {quoted} || ']'", "array<string>") + "[0]"


def _add_markers(json: str) -> str:
    token_pattern = (
        rf'(?=["\d-])(?:"({_STRING_CONTENT_PATTERN})"|({_LOSSY_NUMBER_PATTERN}))'
    )
    return f"""regexp_replace({json}, r'{token_pattern}', '"$2#$1"')"""


def _strip_markers(value: str) -> str:
    """Remove type markers from a value parsed as a string, restoring its JSON representation."""
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '#') THEN btrim(to_json(array(substr({value}, 2))), '[]')
        ELSE {_strip_non_string_markers(value)} END"""


def _strip_non_string_markers(value: str) -> str:
    marker_pattern = f'"(?:([-+.0-9eE]++)#"|(?<=("))#({_STRING_CONTENT_PATTERN}"))'
    return f"regexp_replace(btrim({value}, '#'), r'{marker_pattern}', '$1$2$3')"


def _parse_json(json: str, schema: str) -> str:
    return f"from_json({json}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _parse_json_object(value: str, schema: str) -> str:
    return _parse_json(f"if(startswith({value}, '{{'), {value}, NULL)", schema)


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"

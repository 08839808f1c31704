"""Generate candidate surrogates from a secret key, and format them to match the original mention.

A candidate is a deterministic function of the key, the entity and the attempt number. Early attempts
preserve the entity's exact format. Later attempts produce longer values, so an unused one exists
even if the corpus exhausts a format's value space.
"""

import hashlib
import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.pii import names
from courtlake.llm.pii.detection import (
    DATE_FORMATS,
    FAMILY,
    FEMALE,
    MALE,
    NUMERIC_KINDS,
    parse_date,
    replace_suffix,
)

ATTEMPTS_PER_SHAPE = 4

_MASCULINE_SUFFIXES = {
    masculine: feminine for feminine, masculine in names.FEMININE_SUFFIXES.items()
}


def with_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Return ``kind``, ``entity``, a key-derived ``seed`` and the candidate ``surrogate`` it generates."""
    inner_key, outer_key = (
        F.lit(_derive_key(key, context)) for context in ("inner", "outer")
    )
    inner_hash = F.sha2(
        F.concat_ws("\0", inner_key, "kind", "entity", F.lit(attempt)), 256
    )
    seeded = entities.select(
        "kind", "entity", F.sha2(F.concat(outer_key, inner_hash), 256).alias("seed")
    )

    kind = F.col("kind")
    entity = F.col("entity")
    extra_length = attempt // ATTEMPTS_PER_SHAPE
    randomized = seeded.withColumn(
        "drawn", _randomize_characters(F.concat(F.lit("0" * extra_length), entity))
    )
    # Give invalid dates a day or month of 90-99 so they cannot collide with a valid date.
    invalid_date = F.regexp_replace("drawn", r"(?<=\D)\d(?=\d\D)", "9")
    candidate = (
        F.when(kind == "email", _generate_email(entity, F.col("drawn")))
        .when(kind == "card", _generate_card_number(entity, F.col("drawn")))
        .when(kind == "iban", _generate_iban(entity, F.col("drawn")))
        .when(
            kind == "street_address",
            _generate_street_address(entity, F.col("drawn"), extra_length),
        )
        .when(
            kind == "birth_date",
            F.coalesce(_generate_birth_date(entity, key), invalid_date),
        )
        .when(
            kind == "ip_address",
            _generate_ip_address(entity, keep_widths=not extra_length),
        )
        .when(
            kind == FEMALE,
            _generate_given_name(
                entity, lambda script: script.female, key, extra_length
            ),
        )
        .when(
            kind == MALE,
            _generate_given_name(entity, lambda script: script.male, key, extra_length),
        )
        .when(kind == FAMILY, _generate_family_name(entity, extra_length))
        .otherwise(F.col("drawn"))
    )
    return randomized.select("kind", "entity", "seed", candidate.alias("surrogate"))


def match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators, case and gendered suffix of a mention's value."""
    with_separators = F.zip_with(
        F.split(value, r"\w"),
        F.split(surrogate, ""),
        lambda separator, char: F.concat_ws("", separator, char),
    )
    is_feminine = (kind == FAMILY) & F.lower(value).rlike(
        f".({'|'.join(names.FEMININE_SUFFIXES)})$"
    )
    inflected = F.when(
        is_feminine, replace_suffix(surrogate, _MASCULINE_SUFFIXES)
    ).otherwise(surrogate)
    is_name = kind.isin(FEMALE, MALE, FAMILY)
    hex_value = F.when(
        kind == "mac_address", F.array_join(with_separators, "")
    ).otherwise(surrogate)
    cased_hex = F.when(value == F.lower(value), hex_value).otherwise(F.upper(hex_value))
    formatted_dates = (
        F.when(
            value.contains(separator),
            F.date_format(surrogate.try_cast("date"), date_format),
        )
        for separator, date_format in DATE_FORMATS.items()
    )
    return (
        F.when(kind.isin(*NUMERIC_KINDS, "iban"), F.array_join(with_separators, ""))
        .when(kind.isin("ipv6_address", "mac_address"), cased_hex)
        .when(kind == "birth_date", F.coalesce(*formatted_dates, surrogate))
        .when(
            (is_name | (kind == "email")) & (value == F.upper(value)),
            F.upper(inflected),
        )
        .when(
            is_name, F.translate(F.initcap(F.translate(inflected, "-", " ")), " ", "-")
        )
        .otherwise(surrogate)
    )


def _derive_key(key: str, context: str) -> str:
    return hmac.new(key.encode(), context.encode(), hashlib.sha256).hexdigest()


def _random_index(upper_bound: Column | int, position: Column | int) -> Column:
    """Hash the ``seed`` column and ``position`` to an integer in ``[0, upper_bound)``."""
    return F.pmod(F.xxhash64("seed", F.lit(position)), F.lit(upper_bound)).cast("int")


def _random_letter(alphabet: str, position: Column | int) -> Column:
    return F.substring(F.lit(alphabet), _random_index(len(alphabet), position) + 1, 1)


def _dispatch_by_script(
    text: Column, build_expr: Callable[[names.Script], Column]
) -> Column:
    """Apply ``build_expr`` to the script of the text's first character, falling back to Latin."""
    script_cases = (
        F.when(text.rlike(rf"^\p{{Is{n}}}"), build_expr(s))
        for n, s in names.SCRIPTS.items()
    )
    return F.coalesce(*script_cases, build_expr(names.SCRIPTS["Latin"]))


def _randomize_characters(text: Column) -> Column:
    """Randomize each digit and letter, preserving script and case. Hex strings remain valid hex."""
    is_hexadecimal = text.rlike(r"^[\p{XDigit}:]+$")

    def randomize_char(char: Column, position: Column) -> Column:
        script_letter = _dispatch_by_script(
            char, lambda s: _random_letter(s.consonants + s.vowels, position)
        )
        letter = F.when(is_hexadecimal, _random_letter("abcdef", position)).otherwise(
            script_letter
        )
        return (
            F.when(char.rlike(r"\d"), _random_letter(string.digits, position))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), randomize_char), "")


def _generate_email(entity: Column, randomized: Column) -> Column:
    """Return the randomized address with the original top-level domain."""
    return F.concat(
        F.regexp_extract(randomized, r"^.*\.", 0), F.substring_index(entity, ".", -1)
    )


def _generate_card_number(entity: Column, randomized: Column) -> Column:
    """Generate a card number with the original first (network) digit and a valid Luhn check digit."""
    payload = F.concat(
        F.substring(entity, 1, 1), F.substring(randomized, 2, F.length(randomized) - 2)
    )

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(entity: Column, randomized: Column) -> Column:
    """Generate an IBAN with the original country code and valid mod-97 check digits."""
    country = F.substring(entity, 1, 2)
    account = F.substr(randomized, F.lit(5))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat_ws("", remainder, F.conv(char, 36, 10)).cast("int") % 97

    chars = F.split(F.concat(account, country, F.lit("00")), "")
    check_digits = 98 - F.aggregate(chars, F.lit(0), update_remainder)
    return F.format_string("%s%02d%s", country, check_digits, account)


def _generate_street_address(
    entity: Column, randomized: Column, extra_length: int
) -> Column:
    """Generate a random house number and a synthetic street name, preserving the street type."""
    house_number = F.concat(
        _random_letter("123456789", 0), F.regexp_extract(randomized, r"^\d(\d*)", 1)
    )
    street = F.initcap(_generate_family_name(entity, extra_length))
    return F.concat_ws(" ", house_number, street, F.substring_index(entity, " ", -1))


def _generate_birth_date(entity: Column, key: str) -> Column:
    """Shift the date to another day in the same year; return null if it is not a valid date.

    The days of each year are rotated by a key-derived offset, so surrogates never collide, even if
    the corpus contains every day of the year.
    """
    birth_date = parse_date(entity)
    year = F.year(birth_date)
    days_in_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    offset = 1 + F.pmod(
        F.xxhash64(F.lit(_derive_key(key, "dates")), year), days_in_year - 1
    ).cast("int")
    return F.date_add(
        F.trunc(birth_date, "year"),
        (F.dayofyear(birth_date) - 1 + offset) % days_in_year,
    ).cast("string")


def _generate_ip_address(entity: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        if not keep_widths:
            return _random_index(256, index)
        by_width = F.array(
            _random_index(10, index),
            10 + _random_index(90, index),
            100 + _random_index(156, index),
        )
        return F.element_at(by_width, F.length(octet))

    return F.array_join(
        F.transform(F.split(entity, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _generate_given_name(
    entity: Column,
    get_name_pool: Callable[[names.Script], str],
    key: str,
    extra_length: int,
) -> Column:
    """Map a known name to the next in a key-derived cycle of its pool, and others to a hyphenated name."""

    def build_name(script: names.Script) -> Column:
        permutation = sorted(
            get_name_pool(script).lower().split(),
            key=lambda name: _derive_key(key, name),
        )
        pool = F.split(F.lit(" ".join(permutation)), " ")
        position = F.array_position(pool, entity).cast("int")
        hyphenated = F.concat_ws(
            "-",
            *(
                pool[_random_index(len(permutation), i)]
                for i in range(2 + extra_length)
            ),
        )
        return F.when(position > 0, pool[position % len(permutation)]).otherwise(
            hyphenated
        )

    return _dispatch_by_script(entity, build_name)


def _generate_family_name(entity: Column, extra_length: int) -> Column:
    """Generate a name from random syllables in the original script, preserving any gendered suffix."""

    def build_stem(script: names.Script) -> Column:
        alphabets = [script.consonants, script.vowels] * (3 + extra_length) + [
            script.consonants
        ]
        return F.concat(
            *(
                _random_letter(alphabet, position)
                for position, alphabet in enumerate(alphabets)
            )
        )

    suffix = F.regexp_extract(entity, f".({'|'.join(_MASCULINE_SUFFIXES)})$", 1)
    return F.concat(_dispatch_by_script(entity, build_stem), suffix)

"""Detect PII and secrets in text, and normalize each mention to a canonical entity."""

from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlake.llm.pii import names

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"


class PiiPattern(NamedTuple):
    """Regexes for one kind of identifier: the ``value`` to replace and a ``lead`` prefix to preserve."""

    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|0?\d?\d)"
_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_BIRTH_LABEL = r"(?i:born on|born|date of birth|dob|geboren am|nacid[ao] el|née? le)"
_NAME_WORD = r"\p{Lu}(?:'\p{Lu}|a?c\p{Lu})?\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"

# Date formats, keyed by separator.
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}


def _regex_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


# If two patterns match at the same position, the one listed first takes precedence.
PII_PATTERNS = {
    "email": PiiPattern(
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "secret": PiiPattern(
        r"""(?<=["'])[^\s"']{4,256}+(?=["'])|[\w+/!@#$%^&*.=-]{3,255}[\w=]""",
        lead=rf"""{_SECRET_LABEL}["']? ?(?:=|:(?= ?(?:["']|\S{{0,256}}\d))) ?["']?""",
    ),
    "access_key": PiiPattern(
        r"[A-Za-z\d_-]{16,256}+", lead=r"AKIA|ASIA|gh[pousr]_|sk_live_|xox[bp]-"
    ),
    "iban": PiiPattern(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    "card": PiiPattern(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
    "ip_address": PiiPattern(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6_address": PiiPattern(
        rf"(?:{_HEX_GROUP}:){{2}}"
        rf"(?:(?:{_HEX_GROUP}:){{5}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{0,4}}(?::{_HEX_GROUP}){{1,5}})"
    ),
    "mac_address": PiiPattern(
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})"
    ),
    "street_address": PiiPattern(
        rf"\d{{1,5}} (?:{_NAME_WORD} ){{1,3}}{_regex_alternation(names.STREET_TYPES)}"
    ),
    "birth_date": PiiPattern(
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d/\d\d/|\d\d\.\d\d\.)(?:19|20)\d\d",
        lead=f"{_BIRTH_LABEL}:? ",
    ),
    "national_id": PiiPattern(r"\d{3}-\d\d-\d{4}"),
    "phone": PiiPattern(
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|(?<=\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,13}",
        lead=r"(?:\+(?:\d{1,3}[ .-]|[17]|\d\d))?",
    ),
}
NUMERIC_KINDS = ("card", "national_id", "phone")

_WORD_START = r"(?<![\p{L}\d])"
_WORD_END = r"(?![\p{L}\d])"
_FEMALE_NAMES = " ".join(script.female for script in names.SCRIPTS.values())
_MALE_NAMES = " ".join(script.male for script in names.SCRIPTS.values())
_TITLE = (
    _regex_alternation(names.FEMALE_TITLES, names.MALE_TITLES, names.NEUTRAL_TITLES)
    + r"\.? "
)
_IDENTIFIER = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in PII_PATTERNS.values()
)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}|{_regex_alternation(_FEMALE_NAMES, _MALE_NAMES)} )"
    rf"(?:\p{{Lu}}\. )?{_NAME_WORD}(?: (?!{_TITLE}){_NAME_WORD})?"
)


def _with_word_boundaries(pattern: str) -> str:
    return f"{_WORD_START}(?:{pattern}){_WORD_END}"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains an identifier or a person's name."""
    return text.rlike(_with_word_boundaries(f"{_IDENTIFIER}|{_PERSON}"))


def extract_name_words(text: Column) -> Column:
    """Extract the distinct (``word``, ``kind``) structs from the person names in a text.

    A name is detected as a title or a known given name followed by capitalised words. After a
    gendered title, all words except the last are also classified as given names.
    """

    def parse_full_name(full_name: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(full_name, _TITLE, ""), F.lit(_NAME_WORD), 0
        )

        def classify_word(word: Column, index: Column) -> Column:
            is_given_name = index < F.size(words) - 1
            kind = (
                F.when(word.isin(_FEMALE_NAMES.split()), FEMALE)
                .when(word.isin(_MALE_NAMES.split()), MALE)
                .when(
                    is_given_name
                    & full_name.rlike(rf"^{_regex_alternation(names.FEMALE_TITLES)}\b"),
                    FEMALE,
                )
                .when(
                    is_given_name
                    & full_name.rlike(rf"^{_regex_alternation(names.MALE_TITLES)}\b"),
                    MALE,
                )
                .otherwise(FAMILY)
            )
            return F.struct(word.alias("word"), kind.alias("kind"))

        return F.transform(words, classify_word)

    full_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_with_word_boundaries(_PERSON)), 0)
    )
    return F.array_distinct(F.flatten(F.transform(full_names, parse_full_name)))


def mention_pattern(known_names: Column) -> Column:
    """Build a regex matching identifiers and each word from ``extract_name_words``, even on its own."""
    name_variants = F.transform(
        known_names["word"], lambda word: F.concat_ws("|", word, F.upper(word))
    )
    alternation = F.concat_ws("|", F.lit(_IDENTIFIER), name_variants)
    return F.concat(F.lit(f"{_WORD_START}(?:"), alternation, F.lit(f"){_WORD_END}"))


def parse_mention(mention: Column, known_names: Column) -> Column:
    """Parse a ``mention_pattern`` match into ``kind``, ``lead`` (the preserved prefix) and ``value``."""

    def to_struct(kind: Column, prefix: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), prefix.alias("lead"), value.alias("value"))

    identifier_cases = []
    for name, pii_pattern in PII_PATTERNS.items():
        pattern = f"^({pii_pattern.lead})({pii_pattern.value})$"
        prefix, value = (F.regexp_extract(mention, pattern, group) for group in (1, 2))
        identifier_cases.append(
            F.when(mention.rlike(pattern), to_struct(F.lit(name), prefix, value))
        )
    matching_names = F.filter(
        known_names, lambda known_name: F.upper(known_name["word"]) == F.upper(mention)
    )
    kind = F.coalesce(F.get(matching_names, 0)["kind"], F.lit("secret"))
    return F.coalesce(*identifier_cases, to_struct(kind, F.lit(""), mention))


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity, regardless of case and separators."""
    return (
        F.when(kind.isin(*NUMERIC_KINDS, "iban"), F.regexp_replace(value, r"\W", ""))
        .when(kind == FAMILY, replace_suffix(F.lower(value), names.FEMININE_SUFFIXES))
        .when(kind.isin("email", "ipv6_address", FEMALE, MALE), F.lower(value))
        .when(kind == "mac_address", F.regexp_replace(F.lower(value), r"\W", ""))
        .when(kind == "birth_date", F.coalesce(parse_date(value).cast("string"), value))
        .otherwise(value)
    )


def parse_date(value: Column) -> Column:
    """Parse a date in any of the ``DATE_FORMATS``; return null if none matches."""
    return F.coalesce(
        *(F.try_to_date(value, date_format) for date_format in DATE_FORMATS.values())
    )


def replace_suffix(word: Column, suffix_map: dict[str, str]) -> Column:
    """Replace the word's suffix according to ``suffix_map``, leaving it unchanged if none matches."""
    pattern = f"^(.+?)({'|'.join(suffix_map)}|)$"
    stem, suffix = (F.regexp_extract(word, pattern, group) for group in (1, 2))
    replacements = F.create_map(*map(F.lit, chain(("", ""), *suffix_map.items())))
    return F.concat(stem, replacements[suffix])

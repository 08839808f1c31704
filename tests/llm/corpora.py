"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_COLUMNS = (
    """row serial draw stretch group document copies fingerprint words statistics
    names mentions gaps new given count _salt first_slot n_replaced a.b `c`""".split()
)


def generate_text(seed: int, words: int = 60) -> str:
    """Generate sentences of pseudo-words and stop words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba do ki lu me no pa ri su té".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return " ".join(
        generate_word() + "." * (position % 9 == 8) for position in range(words)
    )


def replace_words(text: str, seed: int, words: int = 1) -> str:
    """Return the text with the given number of randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), words):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


# Covers null, empty and very long texts; duplicate texts, rows and IDs; and null IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\n..."),
    (5, generate_text(5, 70_000)),
    (6, generate_text(1)),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(7)),
    (None, generate_text(10)),
    (-(2**63), "Één"),
    (2**63 - 1, "ÉÉN Twee 🏀 three\x0bfour\x00five"),
]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def brute_force_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_id(rows: Iterable[tuple]) -> int | None:
    return min((row[0] for row in rows if row[0] is not None), default=None)

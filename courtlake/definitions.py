"""Reference DuckDB SQL that defines the expected query results.

Each package has a ``sql`` directory with one file per result. Tests compare the Spark jobs against
these statements. A ``$name`` placeholder expands to the statement with that name.
"""

from pathlib import Path
from string import Template


def load(*extra_dirs: Path) -> dict[str, str]:
    """Return all SQL statements by name, expanded so that each depends only on the input tables."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8"))
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def expand(name: str) -> str:
        dependencies = templates[name].get_identifiers()
        return templates[name].safe_substitute(
            {dep: f"(\n{expand(dep)})" for dep in dependencies}
        )

    return {name: expand(name) for name in sorted(templates)}

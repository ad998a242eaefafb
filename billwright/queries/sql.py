"""DuckDB reference SQL that defines the expected query results independently of Spark."""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def statement(name: str) -> str:
    """Load a SQL statement over the input table views, expanding ``${other}`` into a subquery."""
    template = find_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", template)

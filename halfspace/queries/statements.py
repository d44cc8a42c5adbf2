"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark results in tests.

The statements read the export's tables by name. They are written for clarity, with plain window functions and decimals,
and share no code with the Spark implementation. A ``{{name}}`` placeholder inlines another SQL file as a subquery.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files("halfspace.queries") / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a SQL file and recursively expand its placeholders into one self-contained SELECT."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )

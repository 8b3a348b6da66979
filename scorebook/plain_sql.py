"""Load the DuckDB reference queries used to cross-check job output against a second engine.

Each package keeps its queries in its ``sql`` directory, named after the result. They read the source tables as views
of the same names, and a ``{name}`` placeholder refers to another query. They favor readability over scalability.
"""

import re
from pathlib import Path


def load_named_sql(name: str) -> str:
    """Load a query by name, inlining the queries that it references."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no plain SQL for {name!r}.")
    return load_sql_file(path)


def load_sql_file(path: Path) -> str:
    """Load a query from a file, inlining the queries that it references."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_named_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )

"""Column names and data types for the season totals of box-score stats."""

INNINGS_TOTAL_TYPE = "decimal(18,1)"

_PLURALS = {"win": "wins", "loss": "losses", "save": "saves"}


def total_name(figure: str) -> str:
    """Return the column name for a stat's total, such as ``total_wins`` for ``win``."""
    return f"total_{_PLURALS.get(figure, figure)}"


def total_type(figure: str) -> str:
    """Return the SQL data type of a stat's total."""
    return INNINGS_TOTAL_TYPE if figure == "innings_pitched" else "bigint"


def as_total(figure: str, expr: str) -> str:
    """Return a SQL expression that casts and aliases ``expr`` as the total column for ``figure``."""
    return f"CAST({expr} AS {total_type(figure)}) AS {total_name(figure)}"

"""Spark SQL expressions for string literals, names and code mappings."""

from collections.abc import Mapping

# The nine fielding positions mapped to their scorecard codes, in scorecard order.
POSITION_CODES = {
    "Pitcher": "P",
    "Catcher": "C",
    "First Base": "1B",
    "Second Base": "2B",
    "Third Base": "3B",
    "Shortstop": "SS",
    "Left Field": "LF",
    "Center Field": "CF",
    "Right Field": "RF",
}

# League names mapped to their codes.
LEAGUE_CODES = {"National": "NL", "American": "AL"}

FULL_NAME = "(first_name || ' ' || last_name)"
IS_PITCHER = "(position <=> 'Pitcher')"
PLAYER_YEAR_KEY = "(player_id || '_' || string(year))"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recode(column: str, codes: Mapping[str, str]) -> str:
    """Map column values to their codes. Unmapped values, including null, pass through unchanged."""
    pairs = ", ".join(
        f"{quote_literal(value)}, {quote_literal(code)}"
        for value, code in codes.items()
    )
    return f"decode({column}, {pairs}, {column})"

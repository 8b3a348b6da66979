"""Declared source table schemas. No key constraints are enforced: any business column may hold nulls or duplicates."""

from collections.abc import Mapping

BATTING_STATS = (
    "at_bats",
    "hits",
    "runs",
    "home_runs",
    "rbi",
    "stolen_bases",
    "walks",
    "strikeouts",
)
PITCHING_COUNTS = (
    "earned_runs",
    "hits_allowed",
    "walks_allowed",
    "strikeouts_pitched",
    "win",
    "loss",
    "save",
)
BOX_SCORE_STATS = (*BATTING_STATS, "innings_pitched", *PITCHING_COUNTS)

# SQL predicate matching box-score lines with a null key column: game, player or date.
MISSING_LINE_KEY = "(game_id IS NULL OR player_id IS NULL OR game_date IS NULL)"

# The four warehouse sources and the columns in their CSV deliveries. The loader adds ``loaded_at``.
DELIVERED_COLUMNS = {
    "raw_game_stats": {
        "game_id": "string",
        "player_id": "string",
        "game_date": "date",
        "opponent_team_id": "string",
        **dict.fromkeys(BATTING_STATS, "bigint"),
        "innings_pitched": "decimal(6,1)",
        **dict.fromkeys(PITCHING_COUNTS, "bigint"),
    },
    "raw_players": {
        "player_id": "string",
        "first_name": "string",
        "last_name": "string",
        "position": "string",
        "birth_date": "date",
        "height": "int",
        "weight": "int",
        "throws": "string",
        "bats": "string",
    },
    "raw_salaries": {
        "player_id": "string",
        "year": "int",
        "salary": "bigint",
        "team_id": "string",
    },
    "raw_teams": dict.fromkeys(
        ("team_id", "team_name", "city", "state", "league", "division"), "string"
    ),
}

RAW_TABLES = tuple(DELIVERED_COLUMNS)

_LOADED = {"loaded_at": "timestamp_ntz"}
_CHANGE = {"change_id": "bigint", "changed_at": "timestamp_ntz"}

COLUMNS = {
    **{table: columns | _LOADED for table, columns in DELIVERED_COLUMNS.items()},
    "salary_changes": _CHANGE
    | {"is_deleted": "boolean"}
    | DELIVERED_COLUMNS["raw_salaries"]
    | _LOADED,
    "player_changes": _CHANGE | DELIVERED_COLUMNS["raw_players"] | _LOADED,
    "csv_lines": {
        "line_id": "bigint",
        "source_table": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

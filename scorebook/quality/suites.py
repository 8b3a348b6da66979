"""Definitions of the warehouse's 51 data tests."""

from collections.abc import Iterable, Mapping, Sequence

from scorebook.functions.text import LEAGUE_CODES, POSITION_CODES
from scorebook.quality.checks import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    DataTest,
)


def _build_suite(
    model: str,
    *,
    key: str | None = None,
    players_in: str | None = None,
    filled: Sequence[str] = (),
    accepted: Mapping[str, Iterable] | None = None,
    rules: Mapping[str, str] | None = None,
) -> list[DataTest]:
    """Build the data tests for a model.

    ``key`` must be non-null and unique, ``player_id`` must be non-null and exist in the ``players_in`` model, and the
    ``filled`` columns must be non-null. ``rules`` maps rule names to SQL conditions.
    """
    tests = []
    if key:
        tests += [DataTest(model, NOT_NULL, key), DataTest(model, UNIQUE, key)]
    if players_in:
        tests.append(DataTest(model, NOT_NULL, "player_id"))
        tests.append(DataTest(model, RELATIONSHIPS, "player_id", parent=players_in))
    tests += [DataTest(model, NOT_NULL, column) for column in filled]
    tests += [
        DataTest(model, ACCEPTED_VALUES, column, tuple(values))
        for column, values in (accepted or {}).items()
    ]
    tests += [
        DataTest(model, EXPRESSION, name, expression=rule)
        for name, rule in (rules or {}).items()
    ]
    return tests


_SALARY_COLUMNS = ["year", "salary", "salary_millions"]
_PITCHER_FLAG = {"is_pitcher": (True, False)}

DATA_TESTS = (
    *_build_suite(
        "stg_players",
        key="player_id",
        filled=["full_name", "position", "position_abbreviation"],
        accepted={
            "position": POSITION_CODES.keys(),
            "position_abbreviation": POSITION_CODES.values(),
        },
    ),
    *_build_suite(
        "stg_teams",
        key="team_id",
        filled=["team_name", "league", "division"],
        accepted={"league": LEAGUE_CODES},
    ),
    *_build_suite("stg_salaries", players_in="stg_players", filled=_SALARY_COLUMNS),
    *_build_suite(
        "stg_game_stats", players_in="stg_players", filled=["game_id", "game_date"]
    ),
    *_build_suite(
        "int_pitcher_performance_trends",
        players_in="stg_players",
        filled=["game_date"],
        accepted={"quality_start": (0, 1)},
    ),
    *_build_suite(
        "int_player_value_analysis", players_in="stg_players", filled=["year"]
    ),
    *_build_suite(
        "dim_roster",
        key="player_id",
        filled=["full_name", "position"],
        accepted=_PITCHER_FLAG,
    ),
    *_build_suite(
        "fct_player_salaries",
        key="player_salary_id",
        players_in="dim_roster",
        filled=_SALARY_COLUMNS,
        accepted=_PITCHER_FLAG,
    ),
    *_build_suite(
        "player_performance_analysis",
        key="player_season_id",
        players_in="dim_roster",
        filled=["year"],
    ),
    *_build_suite(
        "pitcher_salary_analysis", players_in="dim_roster", filled=["year", "salary"]
    ),
)


def get_required_models(tests: Iterable[DataTest]) -> set[str]:
    """Return the names of the tested models and of the parent models they reference."""
    return {name for test in tests for name in (test.model, test.parent) if name}

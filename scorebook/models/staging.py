"""Staging views that keep every source row, drop the load timestamp and add a few derived columns.

Nothing is trimmed, case-folded or deduplicated here; the data tests report quality issues. The models are written in
SQL because the catalog stores view definitions as text. Names in braces are placeholders for inputs.
"""

from scorebook.functions import rates
from scorebook.functions.text import FULL_NAME, LEAGUE_CODES, POSITION_CODES, recode
from scorebook.sources.schemas import DELIVERED_COLUMNS

FIRST_POST_COVID_YEAR = 2020


def _build_staging_query(source: str, **derived_columns: str) -> str:
    columns = [
        *DELIVERED_COLUMNS[source],
        *(f"{expr} AS {name}" for name, expr in derived_columns.items()),
    ]
    return f"SELECT {', '.join(columns)} FROM {{{source}}}"


PLAYERS = _build_staging_query(
    "raw_players",
    full_name=FULL_NAME,
    position_abbreviation=recode("position", POSITION_CODES),
)

TEAMS = _build_staging_query(
    "raw_teams",
    full_team_name="city || ' ' || team_name",
    league_abbreviation=recode("league", LEAGUE_CODES),
)

SALARIES = _build_staging_query(
    "raw_salaries",
    salary_millions="salary / 1000000D",
    is_post_covid=f"(year >= {FIRST_POST_COVID_YEAR}) IS TRUE",
)

GAME_STATS = _build_staging_query(
    "raw_game_stats",
    batting_average=rates.batting_average("hits", "at_bats"),
    on_base_percentage=rates.on_base_percentage("hits", "walks", "at_bats"),
    era=rates.over_nine_innings("earned_runs", "innings_pitched"),
    # The warehouse defines WHIP per nine innings. ``season_rates_precise`` has the standard per-inning rate.
    whip=rates.over_nine_innings(
        "double(hits_allowed) + walks_allowed", "innings_pitched"
    ),
)

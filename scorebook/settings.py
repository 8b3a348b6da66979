"""Business settings shared by the jobs."""

from dataclasses import dataclass
from datetime import date

# The placeholder id that scorers use for any player who is not on the team sheet.
PLACEHOLDER_PLAYER_ID = "P000000001"


@dataclass(frozen=True)
class Settings:
    """Build inputs other than the source data. No job reads the system clock, so every run is reproducible.

    Attributes:
        run_date: The reference date for ages and the calendar. Defaults to the end of the 2024 season.
        featured_team: The team whose details appear in the roster.
    """

    run_date: date = date(2024, 10, 1)
    featured_team: str = "TEAM1"


DEFAULT_SETTINGS = Settings()

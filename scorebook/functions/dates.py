"""Date and timestamp helpers. Timestamps are naive UTC, so results do not depend on the session time zone."""

from datetime import UTC, datetime


def season_date(year: str) -> str:
    """Return a SQL expression for January 1 of ``year``, or null if the year is outside the valid date range."""
    return f"if({year} BETWEEN 1 AND 9999, make_date({year}, 1, 1), NULL)"


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return value if value.tzinfo is None else value.astimezone(UTC).replace(tzinfo=None)


def moment(value: datetime) -> str:
    """Format a datetime as a ``timestamp_ntz`` literal in UTC."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(sep=' ')}'"

"""DataFrame helpers shared by the analyses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.text import IS_PITCHER
from scorebook.settings import PLACEHOLDER_PLAYER_ID

PLAYER_SEASON_KEY = ["player_id", "year"]


def dated_lines(lines: DataFrame) -> DataFrame:
    """Keep box-score lines with a non-null player id and game date, and add the game's ``year``."""
    return lines.where("player_id IS NOT NULL AND game_date IS NOT NULL").withColumn(
        "year", F.year("game_date")
    )


def season_sums(lines: DataFrame, stat_cols: Iterable[str]) -> DataFrame:
    """Sum ``stat_cols`` per player and year, keeping the column names. Duplicates are included and nulls count as 0."""
    return (
        dated_lines(lines).groupBy(*PLAYER_SEASON_KEY).agg(*map(sum_or_zero, stat_cols))
    )


def exclude_placeholder_player(df: DataFrame) -> DataFrame:
    """Filter out the placeholder id shared by all unlisted players, which should not be ranked or used for training."""
    return df.where(F.col("player_id") != PLACEHOLDER_PLAYER_ID)


def get_pitcher_ids(players: DataFrame) -> DataFrame:
    """Return the distinct ids of players listed as a pitcher in at least one record."""
    return players.where(IS_PITCHER).select("player_id").distinct()

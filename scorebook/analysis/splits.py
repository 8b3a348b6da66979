"""Team attribution for box-score lines, and player-season splits by team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.models.totals import INNINGS_TOTAL_TYPE
from scorebook.operators.joins import balanced_join
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.sources.tables import read_sources

STINT_KEY = ["player_id", "year", "team_id"]

_HAS_GAME_AND_OPPONENT = (
    "game_id IS NOT NULL AND game_date IS NOT NULL AND opponent_team_id IS NOT NULL"
)
_BATTING_STATS = ("at_bats", "hits", "home_runs")


def with_player_team(lines: DataFrame) -> DataFrame:
    """Add the player's inferred ``team_id`` to each line, preserving the row count.

    A line records only the opponent. If a game's dated lines reference exactly two teams, each of those lines is
    assigned the team that is not its opponent. All other lines get a null.
    """
    game_teams = (
        lines.where(_HAS_GAME_AND_OPPONENT)
        .select("game_id", "opponent_team_id")
        .distinct()
        .groupBy("game_id")
        .agg(
            F.count("*").alias("teams"),
            F.min("opponent_team_id").alias("one_side"),
            F.max("opponent_team_id").alias("other_side"),
        )
        .where("teams = 2")
        .drop("teams")
    )
    team_id_expr = f"if({_HAS_GAME_AND_OPPONENT}, if(opponent_team_id = one_side, other_side, one_side), NULL) AS team_id"
    return balanced_join(
        lines, ensure_size_estimate(game_teams), ["game_id"], "left"
    ).selectExpr(*lines.columns, team_id_expr)


def player_team_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line count, first and last game dates, stats and salary per player, year and team.

    Null keys and duplicate lines are included, so ``game_lines`` sums to the number of box-score lines. ``salary`` is
    the total the team paid the player that year; it is null if no salary is recorded or any key column is null.
    """
    lines, salaries = read_sources(spark, source_dir, "raw_game_stats", "raw_salaries")
    # A salted join hashes entire rows, so prune unused columns first.
    lines = lines.select(
        "game_id",
        "opponent_team_id",
        "player_id",
        "game_date",
        *_BATTING_STATS,
        "innings_pitched",
        "win",
    )
    stints = (
        with_player_team(lines)
        .withColumn("year", F.year("game_date"))
        .groupBy(*STINT_KEY)
        .agg(
            F.count("*").alias("game_lines"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            *map(sum_or_zero, _BATTING_STATS),
            sum_or_zero("innings_pitched"),
            sum_or_zero("win", "wins"),
        )
        .withColumn(
            "innings_pitched", F.col("innings_pitched").cast(INNINGS_TOTAL_TYPE)
        )
    )
    return stints.join(
        salaries.groupBy(*STINT_KEY).agg(F.sum("salary").alias("salary")),
        STINT_KEY,
        "left",
    )

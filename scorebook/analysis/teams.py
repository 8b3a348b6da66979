"""Game results, standings and team ratings derived from the box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.frames import materialize, materialize_with_row_ids
from scorebook.operators.joins import balanced_join
from scorebook.operators.linked_values import solve_linked_values
from scorebook.sources.tables import read_source

AVERAGE_RATING = 0.5
# Prior strength: every team is rated as if it had also tied this many games against an average team.
PRIOR_GAMES = 6
RATING_TOLERANCE = 5e-4


def game_results(lines: DataFrame) -> DataFrame:
    """Return one row per game and team: ``year``, ``team_id``, ``opponent_id``, and runs ``scored`` and ``conceded``.

    A line records only the opponent, so its runs count as conceded by that team. A game is included if its dated lines
    reference exactly two teams, and is assigned to the year of its earliest date.
    """
    team_games = (
        lines.where(
            "game_id IS NOT NULL AND game_date IS NOT NULL AND opponent_team_id IS NOT NULL"
        )
        .groupBy("game_id", F.col("opponent_team_id").alias("team_id"))
        .agg(sum_or_zero("runs", "conceded"), F.min("game_date").alias("game_date"))
    )
    team_result = F.struct("team_id", "conceded")
    games = team_games.groupBy("game_id").agg(
        F.count("*").alias("teams"),
        F.year(F.min("game_date")).alias("year"),
        F.min(team_result).alias("one"),
        F.max(team_result).alias("two"),
    )
    unpivoted = games.where("teams = 2").selectExpr(
        "year", "stack(2, one, two, two, one) AS (own, other)"
    )
    return unpivoted.selectExpr(
        "year",
        "own.team_id",
        "other.team_id AS opponent_id",
        "other.conceded AS scored",
        "own.conceded",
    )


def team_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's win-loss record and run totals per year. A tie counts as half a win in ``win_share``."""
    return (
        game_results(read_source(spark, source_dir, "raw_game_stats"))
        .groupBy("year", "team_id")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(scored > conceded) AS wins"),
            F.expr("count_if(scored < conceded) AS losses"),
            F.expr("count_if(scored = conceded) AS ties"),
            F.expr("sum(scored) AS runs_scored"),
            F.expr("sum(conceded) AS runs_conceded"),
        )
        .withColumn("win_share", F.expr("(wins + ties / 2) / games"))
    )


def team_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each team's rating per year, adjusted for strength of schedule. Ratings average 0.5 within a year.

    The ratings solve ``rating = (3 + (wins - losses) / 2 + sum of the opponents' ratings) / (6 + games)`` to within
    0.05 percent. This is Colley's method with a stronger prior.
    """
    matchups = materialize(
        game_results(read_source(spark, source_dir, "raw_game_stats"))
        .groupBy("year", "team_id", "opponent_id")
        .agg(
            F.count("*").alias("weight"),
            F.expr("sum(signum(scored - conceded)) AS net_wins"),
        )
    )
    constant_term = PRIOR_GAMES * AVERAGE_RATING + F.sum("net_wins") / 2
    team_seasons = matchups.groupBy("year", "team_id").agg(
        F.sum("weight").alias("degree"), constant_term.alias("constant")
    )
    teams = materialize_with_row_ids(team_seasons, "node")
    team_nodes = teams.select("year", "team_id", "node")
    opponent_nodes = team_nodes.toDF("year", "opponent_id", "other")
    edges = balanced_join(matchups, team_nodes, ["year", "team_id"])
    edges = balanced_join(
        edges, opponent_nodes, ["year", "opponent_id"], left_keys_from=matchups
    )
    ratings = solve_linked_values(
        teams,
        edges,
        anchor=PRIOR_GAMES,
        start=AVERAGE_RATING,
        tolerance=RATING_TOLERANCE,
    )
    return teams.join(ratings, "node").selectExpr(
        "year", "team_id", "degree AS games", "value AS rating"
    )

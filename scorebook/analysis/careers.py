"""Player cohort retention and team roster turnover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    dated_lines,
    exclude_placeholder_player,
)
from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.rates import safe_divide
from scorebook.operators.frames import union_all
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sources.tables import read_source, read_sources


def debut_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active player count and average salary per debut cohort and year.

    The debut year is a player's first year in the box scores, so the earliest cohort includes careers that predate
    the data. ``retained_share`` is relative to the debut year. ``average_salary`` uses each player's highest salary
    of the year and ignores players without one. Years in which a cohort has no active players are omitted.
    """
    lines, salaries = read_sources(spark, source_dir, "raw_game_stats", "raw_salaries")
    appearances = dated_lines(lines).select(
        *PLAYER_SEASON_KEY, F.lit(True).alias("played")
    )
    player_seasons = (
        exclude_placeholder_player(
            union_all([appearances, salaries.select(*PLAYER_SEASON_KEY, "salary")])
        )
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.bool_or("played").alias("played"), F.max("salary").alias("salary"))
        .where("played")
    )
    # In both windows, each partition holds at most one row per calendar year.
    cohorts = (
        player_seasons.withColumn(
            "debut_year", F.min("year").over(Window.partitionBy("player_id"))
        )
        .groupBy("debut_year", "year")
        .agg(F.count("*").alias("players"), F.avg("salary").alias("average_salary"))
    )
    cohort_size = F.first("players").over(
        Window.partitionBy("debut_year").orderBy("year")
    )
    return cohorts.withColumn("retained_share", F.col("players") / cohort_size)


def team_roster_turnover(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the players each team kept, signed and lost year over year, with the resulting payroll change.

    A player is on a team's roster in any year they have a contract with it; their pay is the highest such salary, or 0.
    ``payroll_change`` is ``kept_pay_change + signed_pay - lost_pay``. Years after the run year are excluded so that
    players who have not yet signed their next contract are not counted as lost.
    """
    salaries = read_source(spark, source_dir, "raw_salaries").dropna(
        subset=["team_id", "player_id"]
    )
    up_to_run_year = F.col("year") <= settings.run_date.year
    # Emit each contract twice: as ``pay`` in its own year and as ``past_pay`` in the next.
    both_years_expr = (
        "stack(2, year, pay, NULL, year + 1, NULL, pay) AS (year, pay, past_pay)"
    )
    player_pay = (
        salaries.where(up_to_run_year)
        .withColumn("pay", F.coalesce("salary", F.lit(0)))
        .selectExpr("team_id", "player_id", both_years_expr)
        .where(up_to_run_year)
        .groupBy("team_id", *PLAYER_SEASON_KEY)
        .agg(F.max("pay").alias("pay"), F.max("past_pay").alias("past_pay"))
    )
    turnover = player_pay.groupBy("team_id", "year").agg(
        F.expr("count_if(pay IS NOT NULL AND past_pay IS NOT NULL) AS kept"),
        F.expr("count_if(past_pay IS NULL) AS signed"),
        F.expr("count_if(pay IS NULL) AS lost"),
        sum_or_zero("pay - past_pay", "kept_pay_change"),
        sum_or_zero("if(past_pay IS NULL, pay, 0)", "signed_pay"),
        sum_or_zero("if(pay IS NULL, past_pay, 0)", "lost_pay"),
    )
    return turnover.selectExpr(
        "*",
        "kept_pay_change + signed_pay - lost_pay AS payroll_change",
        f"{safe_divide('kept', 'kept + lost')} AS kept_share",
    )

"""Mart table transformations built on the staging DataFrames.

Key uniqueness is not enforced: duplicate players, teams or contracts fan out in joins and are reported by data tests.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import rates
from scorebook.functions.dates import season_date
from scorebook.functions.text import IS_PITCHER, PLAYER_YEAR_KEY
from scorebook.models.totals import as_total, total_name
from scorebook.operators.joins import sharded_cross_join, balanced_join
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.sources.schemas import BOX_SCORE_STATS

FIRST_PITCHER_SALARY_YEAR = 2019

_PLAYER_DETAILS = ("player_id", "full_name", "position", "position_abbreviation")


def build_roster(
    players: DataFrame, teams: DataFrame, run_date: date, featured_team: str
) -> DataFrame:
    """Return every player row with age in the run year, a pitcher flag and the featured team's attributes."""
    team_details = teams.where(F.col("team_id") == featured_team).selectExpr(
        "team_name", "city AS team_city", "state AS team_state", "league", "division"
    )
    player_details = players.select(
        *_PLAYER_DETAILS, "birth_date", "height", "weight", "throws", "bats"
    )
    return sharded_cross_join(
        player_details, team_details, spread_by="player_id"
    ).withColumns(
        {"age": run_date.year - F.year("birth_date"), "is_pitcher": F.expr(IS_PITCHER)}
    )


def build_contracts(
    salaries: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Enrich every salary row with player and team attributes, which are null for unmatched IDs."""
    team_details = teams.select("team_id", "team_name", "league", "division")
    with_team = balanced_join(
        salaries, team_details, ["team_id"], "left", uneven="both"
    )
    with_player = balanced_join(
        with_team,
        players.select(*_PLAYER_DETAILS),
        ["player_id"],
        "left",
        uneven="both",
        left_keys_from=salaries,
    )
    return with_player.selectExpr(
        f"{PLAYER_YEAR_KEY} AS player_salary_id",
        *_PLAYER_DETAILS,
        "year",
        "salary",
        "salary_millions",
        "team_name",
        "league",
        "division",
        f"{IS_PITCHER} AS is_pitcher",
        f"{season_date('year')} AS season_date",
    )


def season_totals(game_stats: DataFrame) -> DataFrame:
    """Aggregate batting and pitching totals per player and calendar year."""
    return game_stats.groupBy("player_id", F.year("game_date").alias("year")).agg(
        *(F.expr(as_total(stat, f"sum({stat})")) for stat in BOX_SCORE_STATS)
    )


def build_player_seasons(
    totals: DataFrame, players: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Enrich ``season_totals`` with player name, salary, season rates and cost per hit, home run and win."""
    player_details = players.select("player_id", "full_name", "position")
    salary_details = salaries.select("player_id", "year", "salary", "salary_millions")
    # Join salaries first because the totals are already partitioned by that join key.
    with_salary = balanced_join(
        totals, salary_details, ["player_id", "year"], "left", uneven="right"
    )
    return balanced_join(
        with_salary, player_details, ["player_id"], "left", uneven="right"
    ).selectExpr(
        f"{PLAYER_YEAR_KEY} AS player_season_id",
        *player_details.columns,
        "year",
        *map(total_name, BOX_SCORE_STATS),
        f"{rates.batting_average('total_hits', 'total_at_bats')} AS season_batting_average",
        f"{rates.over_nine_innings('total_earned_runs', 'total_innings_pitched')} AS season_era",
        "salary",
        "salary_millions",
        f"{rates.cost_per('salary', 'total_hits')} AS cost_per_hit",
        f"{rates.cost_per('salary', 'total_home_runs')} AS cost_per_home_run",
        f"{rates.cost_per('salary', 'total_wins')} AS cost_per_win",
        f"{season_date('year')} AS season_date",
    )


def build_pitcher_salaries(contracts: DataFrame) -> DataFrame:
    """Join pitcher contracts since 2019 to yearly aggregates. Despite their names, ``team_*`` columns span all teams."""
    pitchers = contracts.where(
        F.col("is_pitcher") & (F.col("year") >= FIRST_PITCHER_SALARY_YEAR)
    ).select("year", "player_id", "full_name", "salary", "salary_millions")
    yearly_stats = pitchers.groupBy("year").agg(
        F.countDistinct("player_id").alias("total_pitchers"),
        (F.sum(F.col("salary").cast("double")) / 1e6).alias(
            "team_total_salary_millions"
        ),
        (F.avg("salary") / 1e6).alias("team_avg_salary_millions"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    return balanced_join(pitchers, ensure_size_estimate(yearly_stats), ["year"])

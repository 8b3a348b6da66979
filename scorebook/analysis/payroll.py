"""Contract analyses: rosters, team payrolls and salary trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import PLAYER_SEASON_KEY, get_pitcher_ids, season_sums
from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.rates import safe_divide
from scorebook.operators.frames import (
    greatest_per_key,
    materialize,
    enable_shuffle_reuse,
    union_all,
)
from scorebook.operators.joins import balanced_join
from scorebook.operators.ordered import with_cume_dist
from scorebook.settings import DEFAULT_SETTINGS, Settings
from scorebook.sources.tables import read_source, read_sources


def roster_current_team(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per registered player, with their latest contract up to the run year and its latest team record."""
    players, salaries, teams = read_sources(
        spark, source_dir, "raw_players", "raw_salaries", "raw_teams"
    )
    salaries_to_date = salaries.where(F.col("year") <= settings.run_date.year)
    latest_contracts = greatest_per_key(
        salaries_to_date, ["player_id"], ["year", "loaded_at", "salary", "team_id"]
    )
    latest_teams = greatest_per_key(
        teams, ["team_id"], ["loaded_at", "team_name", "league"]
    ).drop("loaded_at")
    with_team = balanced_join(
        latest_contracts,
        latest_teams,
        ["team_id"],
        "left",
        left_keys_from=salaries_to_date,
    )
    player_ids = players.select("player_id").dropna().distinct()
    return player_ids.join(with_team, "player_id", "left").selectExpr(
        "player_id", "year AS contract_year", "salary", "team_id", "team_name", "league"
    )


def team_payroll_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total payroll, pitcher payroll, and contracted players' wins and home runs per team and year.

    A traded player's stats count in full for each team that paid them.
    """
    lines, players, salaries = read_sources(
        spark, source_dir, "raw_game_stats", "raw_players", "raw_salaries"
    )
    contracts = salaries.where("team_id IS NOT NULL AND year IS NOT NULL")
    player_seasons = season_sums(lines, ["win", "home_runs"])
    pitchers = get_pitcher_ids(players).withColumn("is_pitcher", F.lit(True))
    with_pitcher_flag = balanced_join(contracts, pitchers, ["player_id"], "left")
    player_pay = with_pitcher_flag.groupBy(
        "team_id", *PLAYER_SEASON_KEY, "is_pitcher"
    ).agg(sum_or_zero("salary"))
    return (
        balanced_join(
            player_pay,
            player_seasons,
            PLAYER_SEASON_KEY,
            "left",
            left_keys_from=contracts,
        )
        .groupBy("team_id", "year")
        .agg(
            sum_or_zero("salary", "payroll"),
            sum_or_zero("if(is_pitcher, salary, 0)", "pitcher_payroll"),
            F.count("player_id").alias("players"),
            sum_or_zero("win", "wins"),
            sum_or_zero("home_runs"),
        )
        .withColumn(
            "cost_per_win",
            F.expr(f"if(payroll > 0, {safe_divide('payroll', 'wins')}, NULL)"),
        )
    )


def payroll_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up contracts, players and salary by year, league, division and team, with subtotals and a grand total.

    ``depth`` is the number of columns a row is grouped by; it distinguishes a subtotal from a null in the data.
    """
    salaries, teams = read_sources(spark, source_dir, "raw_salaries", "raw_teams")
    rollup_cols = ["year", "league", "division", "team_id"]
    divisions = teams.select("team_id", "league", "division")
    contracts = balanced_join(salaries, divisions, ["team_id"], "left", uneven="both")
    totals = contracts.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("contracts"),
        F.countDistinct("player_id").alias("players"),
        sum_or_zero("salary", "total_salary"),
    )
    return totals.select("depth", *rollup_cols, "contracts", "players", "total_salary")


def salary_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's highest salary per year, with its year-over-year change and percentile (``cume_dist``)."""
    salaries = (
        read_source(spark, source_dir, "raw_salaries")
        .select(*PLAYER_SEASON_KEY, "salary")
        .dropna()
    )
    career_window = Window.partitionBy("player_id").orderBy("year")
    previous_salary = F.when(
        F.lag("year").over(career_window) + 1 == F.col("year"),
        F.lag("salary").over(career_window),
    )
    yearly_salaries = salaries.groupBy(*PLAYER_SEASON_KEY).agg(
        F.max("salary").alias("salary")
    )
    with_previous = materialize(
        yearly_salaries.withColumn("previous_salary", previous_salary)
    )
    return with_cume_dist(
        with_previous, ["year"], "salary", "salary_percentile"
    ).selectExpr(
        *with_previous.columns,
        "salary - previous_salary AS salary_change",
        f"{safe_divide('salary_change', 'previous_salary')} AS change_ratio",
        "salary_percentile",
    )


def contract_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find players who were paid but did not play, or played without a contract, in each year with games."""
    lines, salaries = read_sources(spark, source_dir, "raw_game_stats", "raw_salaries")
    dated_lines = lines.where("game_date IS NOT NULL")
    line_counts = enable_shuffle_reuse(
        dated_lines.groupBy("player_id", F.year("game_date").alias("year")).agg(
            F.count("*").alias("game_lines")
        )
    )
    # Safe to broadcast: one row per calendar year.
    seasons = F.broadcast(line_counts.select("year").distinct())
    contracts = salaries.join(seasons, "year", "left_semi")
    return (
        union_all(
            [
                line_counts,
                contracts.select(
                    *PLAYER_SEASON_KEY, "salary", F.lit(True).alias("is_contract")
                ),
            ]
        )
        .where("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.expr("count(is_contract) > 0 AS was_paid"),
            sum_or_zero("game_lines"),
            sum_or_zero("salary"),
        )
        .where("was_paid != (game_lines > 0)")
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "if(was_paid, 'paid_not_played', 'played_not_paid') AS gap",
            "game_lines",
            "salary AS total_salary",
        )
    )

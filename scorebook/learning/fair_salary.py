"""Estimate a player's expected salary from performance, age and position."""

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    season_sums,
    exclude_placeholder_player,
)
from scorebook.learning import backtest
from scorebook.operators.frames import materialize
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_sources

# Fallback prediction when there is no earlier season to train on.
DEFAULT_SALARY = 1_000_000

# Playing-time (exposure) column -> (exposure at which a rate is shrunk by half, outcome columns).
_RATE_STAT_SPECS = {
    "at_bats": (
        100,
        ("hits", "home_runs", "walks", "strikeouts", "stolen_bases", "rbi"),
    ),
    "innings_pitched": (
        30,
        (
            "earned_runs",
            "hits_allowed",
            "walks_allowed",
            "strikeouts_pitched",
            "win",
            "save",
        ),
    ),
}
_STAT_COLUMNS = [
    stat
    for exposure, (_, outcomes) in _RATE_STAT_SPECS.items()
    for stat in (exposure, *outcomes)
]

_FEATURES = [
    "year",
    *(f"pow({backtest.AGE_FEATURE}, {power})" for power in (1, 2, 3)),
    *backtest.POSITION_FEATURES,
    *(f"log1p(greatest({exposure}, 0))" for exposure in _RATE_STAT_SPECS),
    # Career rates, shrunk towards zero for small samples. The shrinkage factor is also a feature.
    *(
        f"career_{stat} / (greatest(career_{exposure}, 0) + {shrinkage})"
        for exposure, (shrinkage, outcomes) in _RATE_STAT_SPECS.items()
        for stat in (exposure, *outcomes)
    ),
]


def fair_salary_model(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return the salary, predicted ``fair_salary`` and their ``pay_ratio`` for each paid player in the latest season.

    Log salary is regressed on earlier seasons only. Errors are reported against a baseline that always predicts the
    geometric mean salary of those seasons.
    """
    game_stats, players, salaries = read_sources(
        spark, source_dir, "raw_game_stats", "raw_players", "raw_salaries"
    )
    career_window = Window.partitionBy("player_id").orderBy("year")
    career_stats = season_sums(
        exclude_placeholder_player(game_stats), _STAT_COLUMNS
    ).withColumns(
        {
            f"career_{stat}": F.sum(F.col(stat).cast("double")).over(career_window)
            for stat in _STAT_COLUMNS
        }
    )
    season_salaries = (
        salaries.where("salary > 0")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.max("salary").alias("salary"))
    )
    enriched_df = backtest.with_player_attributes(career_stats, players)
    train_df, test_df = backtest.hold_out_latest_year(
        materialize(enriched_df.join(season_salaries, PLAYER_SEASON_KEY))
    )

    log_mean, log_min, log_max = train_df.selectExpr(
        "avg(ln(salary))", "min(ln(salary))", "max(ln(salary))"
    ).first()
    log_mean = log(DEFAULT_SALARY) if log_mean is None else log_mean
    log_salary = F.lit(log_mean)
    if log_min != log_max:
        # Clamp to the training range so that outlier stats cannot produce an implausible salary.
        raw_prediction = backtest.fit_ridge_regression(
            train_df, _FEATURES, "ln(salary)"
        )
        log_salary = F.least(F.greatest(raw_prediction, F.lit(log_min)), F.lit(log_max))

    predictions = test_df.select(
        *PLAYER_SEASON_KEY, "salary", F.exp(log_salary).alias("fair_salary")
    )
    scored_df = predictions.withColumn(
        "pay_ratio", F.col("salary") / F.col("fair_salary")
    )
    backtest.report_errors(
        Warehouse(spark, target),
        "fair_salary",
        scored_df,
        F.ln("pay_ratio"),
        F.ln("salary") - log_mean,
    )
    return scored_df

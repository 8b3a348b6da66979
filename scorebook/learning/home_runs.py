"""Project home-run rates from earlier seasons."""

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

MIN_AT_BATS = 30
# Number of past at bats at which a batter's own history and the prior from similar players have equal weight.
SHRINKAGE_AT_BATS = 100

_HISTORY_WEIGHT = f"(past_at_bats / (past_at_bats + {SHRINKAGE_AT_BATS}))"
_FEATURES = [
    _HISTORY_WEIGHT,
    f"{_HISTORY_WEIGHT} * past_rate",
    f"{_HISTORY_WEIGHT} * past_rate * {backtest.AGE_FEATURE}",
    backtest.AGE_FEATURE,
    *(
        f"(1 - {_HISTORY_WEIGHT}) * {feature}"
        for feature in (*backtest.BODY_SIZE_FEATURES, *backtest.POSITION_FEATURES)
    ),
]


def home_run_projection(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return past, actual and projected home runs per at bat for the latest season.

    Batters need at least 30 at bats in that season and 30 before it. The projection blends a batter's own history
    with a prior based on body size and position, using weights trained on earlier seasons only. Errors are reported
    against a baseline that always predicts the mean past rate.
    """
    game_stats, players = read_sources(
        spark, source_dir, "raw_game_stats", "raw_players"
    )
    history_window = (
        Window.partitionBy("player_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seasons = season_sums(
        exclude_placeholder_player(game_stats), ["at_bats", "home_runs"]
    ).withColumns(
        {
            "past_at_bats": F.sum("at_bats").over(history_window),
            "past_rate": F.try_divide(
                F.sum("home_runs").over(history_window),
                F.sum("at_bats").over(history_window),
            ),
            "actual_rate": F.try_divide("home_runs", "at_bats"),
        }
    )
    enriched_df = materialize(backtest.with_player_attributes(seasons, players))
    is_qualified = f"at_bats >= {MIN_AT_BATS} AND past_at_bats >= {MIN_AT_BATS}"
    train_df, test_df = (
        split.where(is_qualified)
        for split in backtest.hold_out_latest_year(enriched_df)
    )

    has_label_variance = train_df.selectExpr(
        "min(actual_rate) < max(actual_rate)"
    ).first()[0]
    rate = (
        backtest.fit_ridge_regression(train_df, _FEATURES, "actual_rate")
        if has_label_variance
        else F.col("past_rate")
    )
    projected = F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))
    scored_df = test_df.select(
        *PLAYER_SEASON_KEY,
        "past_rate",
        "actual_rate",
        projected.alias("projected_rate"),
    )

    baseline = F.lit(test_df.select(F.avg("past_rate")).first()[0])
    actual = F.col("actual_rate")
    backtest.report_errors(
        Warehouse(spark, target),
        "home_run_projection",
        scored_df,
        F.col("projected_rate") - actual,
        baseline - actual,
    )
    return scored_df

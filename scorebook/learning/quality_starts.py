"""Forecast quality starts from a pitcher's earlier outings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    dated_lines,
    get_pitcher_ids,
    exclude_placeholder_player,
)
from scorebook.functions.aggregates import sum_or_zero
from scorebook.functions.rates import QUALITY_START
from scorebook.learning import backtest
from scorebook.operators.frames import materialize
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import read_sources

# An outing of at least this many innings is treated as a start rather than a relief appearance.
MIN_STARTER_INNINGS = 4

_PER_OUTING_STATS = ("quality_start", "started", "innings")
_PER_INNING_STATS = (
    "earned_runs",
    "hits_allowed",
    "walks_allowed",
    "strikeouts_pitched",
    "innings",
)

# Features use earlier dates only. The constants in the denominators shrink small-sample rates.
_FEATURES = [
    "1 / (past_outings + 1)",
    "int(past_outings = 0)",
    "past_started / greatest(past_outings, 1)",
    *(f"past_{stat} / (past_outings + 4)" for stat in _PER_OUTING_STATS),
    *(f"past_{stat} / (past_innings + 30)" for stat in _PER_INNING_STATS),
]


def build_outing_history(game_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Return ``quality_start`` and ``past_*`` totals over earlier dates, per registered pitcher and date pitched."""
    outings = (
        dated_lines(exclude_placeholder_player(game_stats))
        .where("innings_pitched > 0")
        .groupBy(*PLAYER_SEASON_KEY, "game_date")
        .agg(
            F.expr(f"max(if({QUALITY_START}, 1, 0)) AS quality_start"),
            F.expr(f"max(int(innings_pitched >= {MIN_STARTER_INNINGS})) AS started"),
            F.expr("double(sum(innings_pitched)) AS innings"),
            *(
                sum_or_zero(stat)
                for stat in _PER_INNING_STATS
                if stat not in _PER_OUTING_STATS
            ),
        )
        .join(get_pitcher_ids(players), "player_id")
    )
    history_window = (
        Window.partitionBy("player_id")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return outings.select(
        *PLAYER_SEASON_KEY,
        "game_date",
        "quality_start",
        F.count("*").over(history_window).alias("past_outings"),
        *(
            F.coalesce(F.sum(stat).over(history_window), F.lit(0)).alias(f"past_{stat}")
            for stat in dict.fromkeys(_PER_OUTING_STATS + _PER_INNING_STATS)
        ),
    )


def quality_start_forecast(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return the ``quality_start`` label and its pre-game ``probability`` for each outing in the latest season.

    The model is trained on earlier seasons only. Errors are reported against a baseline that always predicts the
    quality-start rate of those seasons.
    """
    game_stats, players = read_sources(
        spark, source_dir, "raw_game_stats", "raw_players"
    )
    train_df, test_df = backtest.hold_out_latest_year(
        materialize(build_outing_history(game_stats, players))
    )
    base_rate, has_both_classes = train_df.selectExpr(
        "coalesce(avg(quality_start), 0.5D)", "min(quality_start) < max(quality_start)"
    ).first()
    probability = (
        backtest.fit_logistic_regression(train_df, _FEATURES, "quality_start")
        if has_both_classes
        else F.lit(base_rate)
    )
    scored_df = test_df.select(
        "player_id", "game_date", "quality_start", probability.alias("probability")
    )

    actual = F.col("quality_start")
    backtest.report_errors(
        Warehouse(spark, target),
        "quality_start_forecast",
        scored_df,
        F.col("probability") - actual,
        base_rate - actual,
    )
    return scored_df

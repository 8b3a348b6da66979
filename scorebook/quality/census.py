"""Row counts by player across models, computed once for both model sizes and relationship tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.frames import materialize, union_all
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.quality.checks import DataTest, ScreeningResult


@dataclass(frozen=True)
class PlayerRowCounts:
    """Materialized ``counts`` per model: one row per player missing from its parent, and one for all other players."""

    counts: DataFrame

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` and ``player_count`` of each non-empty ``model``."""
        return self.counts.groupBy("model").agg(
            sum_or_zero("row_count"), sum_or_zero("player_count")
        )

    def unknown_players(self, model: str) -> DataFrame:
        """Return the distinct ``player_id`` values that fail a model's relationship test."""
        model_counts = self.counts.where(F.col("model") == model)
        return ensure_size_estimate(
            model_counts.select(F.col("unknown_player").alias("player_id")).dropna()
        )


def count_player_rows(
    frames: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    screenings: Mapping[str, ScreeningResult],
) -> PlayerRowCounts:
    """Count rows by player in one scan of each model, reusing the counts in ``screenings`` where available.

    A single aggregation pivots each player's row counts into one column per model. This avoids joining models to their
    parents and reduces a hot key to one row per task before the shuffle. ``frames`` must include the parent models.
    """
    parents = {test.model: test.parent for test in tests if test.looks_up_players}
    unioned_df = union_all(
        _player_rows(name, df, screenings.get(name)) for name, df in frames.items()
    )
    by_player = unioned_df.groupBy("player_id").agg(
        *(F.sum(name).alias(name) for name in frames)
    )
    missing_flags = [
        F.col(name).isNull().alias(f"not_in_{name}")
        for name in frames
        if name in parents.values()
    ]
    by_model = by_player.unpivot(
        ["player_id", *missing_flags], list(frames), "model", "row_count"
    ).dropna(subset="row_count")
    is_unknown = F.lit(False)
    for model, parent in parents.items():
        is_unknown |= (F.col("model") == model) & F.col(f"not_in_{parent}")
    grouped = by_model.groupBy(
        "model", F.when(is_unknown, F.col("player_id")).alias("unknown_player")
    )
    return PlayerRowCounts(
        materialize(
            grouped.agg(
                sum_or_zero("row_count"), F.count("player_id").alias("player_count")
            )
        )
    )


def _player_rows(
    model: str, df: DataFrame, screening: ScreeningResult | None
) -> DataFrame:
    """Select ``player_id`` (null if the model has no such column) and a row count column named after the model."""
    df = (
        screening.rows_per_player if screening else df.withColumn("row_count", F.lit(1))
    )
    player_id = (
        F.col("player_id") if "player_id" in df.columns else F.lit(None).cast("string")
    )
    return df.select(player_id.alias("player_id"), F.col("row_count").alias(model))

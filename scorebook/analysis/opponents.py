"""Batting averages adjusted for opponent strength."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analysis.common import PLAYER_SEASON_KEY, dated_lines
from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.frames import cached, materialize, materialize_with_row_ids
from scorebook.operators.joins import balanced_join, prepare_repeated_join
from scorebook.operators.sizes import scale_tasks_to_input
from scorebook.session import configured, shuffle_partitions
from scorebook.sinks.folders import short_lived_scratch
from scorebook.sources.tables import read_source

OPPONENT_SEASON_KEY = ["opponent_team_id", "year"]

# Pseudo-counts (hits, expected hits) that shrink small-sample estimates towards the prior mean.
SKILL_PRIOR = (5, 20)
EASE_PRIOR = (50, 50)

# Iterations between checkpoints. Truncating lineage bounds both plan size and recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 3

# A task holds one block's batter and opponent factors in memory. Its matchups are streamed.
BATTERS_PER_BLOCK = 250_000
# Allows DataFrames partitioned by block to be joined on block plus another key without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def opponent_adjusted_batting(
    spark: SparkSession, source_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Return each player-season's batting average, adjusted for opponent strength.

    Hit probability is modelled as the batter's skill factor times the opponent's ease factor. Ease starts at 1, and the
    two are fitted alternately for ``sweeps`` iterations. Lines with invalid counts are excluded.
    """
    lines = dated_lines(read_source(spark, source_dir, "raw_game_stats")).where(
        "opponent_team_id IS NOT NULL AND at_bats > 0 AND hits BETWEEN 0 AND at_bats"
    )
    with scale_tasks_to_input(lines), short_lived_scratch(spark):
        batting_aggs = [sum_or_zero("at_bats"), sum_or_zero("hits")]
        matchup_totals = materialize(
            lines.groupBy(*PLAYER_SEASON_KEY, "opponent_team_id").agg(*batting_aggs)
        )
        batters = materialize_with_row_ids(
            matchup_totals.groupBy(*PLAYER_SEASON_KEY).agg(*batting_aggs), "batter"
        )
        opponents = materialize_with_row_ids(
            matchup_totals.select(*OPPONENT_SEASON_KEY).distinct(), "opponent"
        )
        with_opponent_ids = balanced_join(
            matchup_totals, opponents, OPPONENT_SEASON_KEY
        ).drop("opponent_team_id")

        # A block is a hash bucket of one season's batters, so it only needs that season's opponents.
        num_seasons, max_batters = (
            batters.groupBy("year").count().select(F.count("*"), F.max("count")).first()
        )
        blocks_per_season = (max_batters or 0) // BATTERS_PER_BLOCK + 1
        # Blocks are hash-partitioned, so extra partitions reduce collisions.
        num_partitions = max(
            shuffle_partitions(spark), 2 * num_seasons * blocks_per_season
        )

        def partition_by_block(df: DataFrame) -> DataFrame:
            block_id = F.expr(
                f"year * {blocks_per_season} + pmod(hash(player_id), {blocks_per_season})"
            )
            return (
                df.withColumn("block", block_id)
                .drop("year")
                .repartition(num_partitions, "block")
            )

        with configured(spark, _COPARTITIONED_JOIN_CONF):
            batter_ids = partition_by_block(batters.drop("at_bats", "hits"))
            with cached(
                _join_copartitioned(
                    partition_by_block(with_opponent_ids), batter_ids, "player_id"
                ).drop("player_id")
            ) as matchups:
                batter_factors = materialize(
                    _fit_batter_skills(matchups, opponents, num_partitions, sweeps)
                )
        adjusted = batters.join(batter_factors, "batter").withColumnRenamed(
            "factor", "adjusted_average"
        )
        return materialize(
            adjusted.select(*PLAYER_SEASON_KEY, "at_bats", "hits", "adjusted_average"),
            lasting=True,
        )


def _fit_batter_skills(
    matchups: DataFrame, opponents: DataFrame, num_partitions: int, sweeps: int
) -> DataFrame:
    """Fit each batter's ``factor`` over ``sweeps`` iterations.

    ``matchups`` must be cached and partitioned by block into ``num_partitions``. Matchups and batter factors are never
    shuffled. Each iteration sends a block only the opponent factors it needs, and gets back partial sums per opponent.
    """
    join_to_blocks = prepare_repeated_join(
        materialize(matchups.select("block", "opponent").distinct()),
        "opponent",
        like=opponents,
    )
    batter_factors = _fit_factors(
        matchups.withColumn("factor", F.lit(1.0)), ["block", "batter"], SKILL_PRIOR
    )
    for iteration in range(1, sweeps):
        opponent_factors = _fit_factors(
            _join_copartitioned(matchups, batter_factors, "batter"),
            ["opponent"],
            EASE_PRIOR,
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            opponent_factors = materialize(opponent_factors)
        block_opponent_factors = join_to_blocks(opponent_factors).repartition(
            num_partitions, "block"
        )
        batter_factors = _fit_factors(
            _join_copartitioned(matchups, block_opponent_factors, "opponent"),
            ["block", "batter"],
            SKILL_PRIOR,
        )
    return batter_factors.drop("block")


def _join_copartitioned(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join two DataFrames that are co-partitioned by block, without shuffling or sorting either."""
    return df.join(lookup.hint("shuffle_hash"), ["block", join_key])


def _fit_factors(
    matchups: DataFrame, group_cols: list[str], prior: tuple[int, int]
) -> DataFrame:
    """Fit each group's ``factor`` as the smoothed ratio of hits to expected hits, given the other side's ``factor``."""
    prior_hits, prior_expected = prior
    return matchups.groupBy(group_cols).agg(
        F.expr(
            f"(sum(hits) + {prior_hits}) / (sum(at_bats * factor) + {prior_expected}) AS factor"
        )
    )

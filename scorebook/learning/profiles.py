"""Batter profiles, with nearest-neighbour search and clustering by playing style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analysis.common import (
    PLAYER_SEASON_KEY,
    season_sums,
    exclude_placeholder_player,
)
from scorebook.learning import backtest
from scorebook.operators.frames import materialize
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.tables import read_source

PROFILE_STATS = ("hits", "home_runs", "walks", "strikeouts", "stolen_bases")
PROFILE_RATE_COLUMNS = [f"{stat}_rate" for stat in PROFILE_STATS]
MIN_AT_BATS = 50
NUM_ARCHETYPES = 4

_SCALED_COLUMNS = [f"{stat}_scaled" for stat in PROFILE_STATS]


def build_batter_profiles(game_stats: DataFrame) -> DataFrame:
    """Compute five per-at-bat rates for each player-season with at least 50 at bats."""
    seasons = season_sums(
        exclude_placeholder_player(game_stats), ["at_bats", *PROFILE_STATS]
    ).where(F.col("at_bats") >= MIN_AT_BATS)
    return seasons.selectExpr(
        *PLAYER_SEASON_KEY,
        "at_bats",
        *(f"{stat} / at_bats AS {stat}_rate" for stat in PROFILE_STATS),
    )


def comparable_batters(
    spark: SparkSession, source_dir: str, *, comparables: int = 5
) -> DataFrame:
    """Return each batter's exact nearest neighbours within the same season, ranked nearest first."""
    profiles = build_batter_profiles(read_source(spark, source_dir, "raw_game_stats"))
    neighbours = nearest_neighbours(
        profiles, "year", "player_id", PROFILE_RATE_COLUMNS, comparables
    )
    return neighbours.selectExpr(
        *PLAYER_SEASON_KEY, "neighbour AS comparable_player_id", "distance", "place"
    )


def batter_archetypes(
    spark: SparkSession, source_dir: str, *, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster batter-seasons into four archetypes using k-means on their standardized profiles.

    Returns each season's ``archetype`` and its ``distance`` from the cluster centroid. Overwrites the mart table
    ``batter_archetype_profiles`` with the cluster sizes and mean profiles.
    """
    profiles = materialize(
        build_batter_profiles(read_source(spark, source_dir, "raw_game_stats"))
    )
    moments = profiles.select(
        *(
            F.struct(F.avg(rate), F.stddev_pop(rate)).alias(rate)
            for rate in PROFILE_RATE_COLUMNS
        )
    ).first()
    scaled_df = profiles.withColumns(
        {
            name: (F.col(rate) - mean) / stddev if stddev else F.lit(0.0)
            for name, rate, (mean, stddev) in zip(
                _SCALED_COLUMNS, PROFILE_RATE_COLUMNS, moments, strict=True
            )
        }
    )
    if any(stddev for _, stddev in moments):
        features_df = scaled_df.withColumn(
            "features", array_to_vector(F.array(*_SCALED_COLUMNS))
        )
        # The default block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=NUM_ARCHETYPES,
            seed=seed,
            tol=0.01,
            solver="row",
            predictionCol="archetype",
        )
        model = kmeans.setMaxIter(backtest.MAX_ITERATIONS).fit(features_df)
        backtest.warn_if_not_converged(
            "The clustering of batters", model.summary.numIter
        )
        clustered_df = model.transform(features_df)
    else:
        clustered_df = scaled_df.withColumn("archetype", F.lit(0))

    means = (
        F.avg(name).alias(f"mean_{name}")
        for name in PROFILE_RATE_COLUMNS + _SCALED_COLUMNS
    )
    centroids = clustered_df.groupBy("archetype").agg(
        F.count("*").alias("seasons"), *means
    )
    saved_centroids = Warehouse(spark, target).replace_table(
        MART, "batter_archetype_profiles", centroids
    )
    distance = f"sqrt({' + '.join(f'pow({name} - mean_{name}, 2)' for name in _SCALED_COLUMNS)}) AS distance"
    # Safe to broadcast: the centroid table has one row per archetype.
    return clustered_df.join(F.broadcast(saved_centroids), "archetype").selectExpr(
        *PLAYER_SEASON_KEY, "at_bats", "archetype", distance
    )

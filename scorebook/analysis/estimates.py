"""Sketch-based approximate aggregates: a single scan, bounded memory, and no shuffle of the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analysis.common import dated_lines
from scorebook.operators.joins import balanced_join
from scorebook.sinks.warehouse import MART, Warehouse
from scorebook.sources.tables import read_source

# 2^14 registers give a standard error of about 0.8 percent in 16 KB.
HLL_LG_CONFIG_K = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

KEY_COLUMNS = ("game_id", "player_id", "opponent_team_id")
HEAVY_HITTER_MIN_SHARE = 0.0015
# Tracking this many items bounds each count's error at about 0.0002 of the total row count.
MAX_TRACKED_ITEMS = 10_000
# Sketches are first merged into this many groups, so no single task has to merge one from every input split.
_MERGE_GROUPS = 256


def build_monthly_player_sketches(lines: DataFrame) -> DataFrame:
    """Return the start date, exact line count and HyperLogLog sketch of player ids for each month with games."""
    # Hash the ids because the sketch ignores empty strings.
    player_sketch = F.hll_sketch_agg(F.xxhash64("player_id"), HLL_LG_CONFIG_K)
    by_month = dated_lines(lines).groupBy(F.trunc("game_date", "month").alias("month"))
    return by_month.agg(F.count("*").alias("game_lines"), player_sketch.alias("sketch"))


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches into line counts and estimated distinct players per month, per year and overall."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (grain, period_start)"
    estimated_players = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    by_period = sketches.selectExpr(periods_expr, "game_lines", "sketch").groupBy(
        "grain", "period_start"
    )
    return by_period.agg(
        F.sum("game_lines").alias("game_lines"), estimated_players.alias("players")
    )


def approx_active_players(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the ``monthly_player_sketches`` mart table and use it to estimate active players per period."""
    sketches = build_monthly_player_sketches(
        read_source(spark, source_dir, "raw_game_stats")
    )
    return estimate_active_players(
        Warehouse(spark, target).replace_table(
            MART, "monthly_player_sketches", sketches
        )
    )


def approx_salary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate six salary percentiles per year and position.

    Each estimate is an observed salary, with a rank error of at most 0.1 percent.
    """
    salaries = read_source(spark, source_dir, "raw_salaries").where(
        "salary IS NOT NULL"
    )
    positions = read_source(spark, source_dir, "raw_players").select(
        "player_id", "position"
    )
    quantiles = F.percentile_approx(
        "salary", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        balanced_join(salaries, positions, ["player_id"], "left", uneven="both")
        .groupBy("year", "position")
        .agg(
            F.count("*").alias("contracts"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("bands"),
        )
        .select("*", F.explode("bands").alias("percentile", "salary"))
        .select("year", "position", "percentile", "contracts", "salary")
    )


def approx_frequent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find skewed game, player and opponent ids in the box-score lines, such as the placeholder player id.

    Ids in over 0.2 percent of the lines are always reported; ids in under 0.1 percent never are.
    """
    sketches = (
        read_source(spark, source_dir, "raw_game_stats")
        .select(
            *KEY_COLUMNS, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({name}, {MAX_TRACKED_ITEMS}) AS {name}"
                )
                for name in KEY_COLUMNS
            ),
        )
        .unpivot("lines", list(KEY_COLUMNS), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("lines").alias("table_lines"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS})) AS (key_value, estimated_lines)"
    return sketches.selectExpr("column_name", top_k_expr, "table_lines").where(
        f"key_value IS NOT NULL AND estimated_lines > {HEAVY_HITTER_MIN_SHARE} * table_lines"
    )

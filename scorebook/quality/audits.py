"""Data quality audits that explain test failures by locating bad records and measuring their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.models.registry import ModelFrames
from scorebook.operators.frames import union_all
from scorebook.operators.joins import flag_unmatched_keys
from scorebook.session import create_local_df, run_concurrently
from scorebook.sinks.warehouse import AUDIT, Warehouse
from scorebook.sources.schemas import DELIVERED_COLUMNS, RAW_TABLES
from scorebook.sources.tables import read_source

# SQL templates that encode each data type as an integer while keeping distinct values distinct.
_AS_NUMBER = {
    "int": "{}",
    "bigint": "{}",
    "date": "unix_date({})",
    "decimal(6,1)": "{} * 10",
}
_CELL_COLUMNS = ("column_id", "is_text", "is_null", "text", "number")


def dq_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column: row, null, empty string, padded string and exact distinct counts.

    Each table is scanned once. Its values are pre-aggregated into counts before the shuffle, and all five metrics are
    derived from those counts.
    """
    columns = [
        (table, name) for table in RAW_TABLES for name in DELIVERED_COLUMNS[table]
    ]
    unpivoted_df = union_all(
        _unpivot_cells(read_source(spark, source_dir, table), table, columns)
        for table in RAW_TABLES
    )
    metrics_df = (
        unpivoted_df.groupBy(*_CELL_COLUMNS)
        .count()
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE is_null) AS null_count"),
            F.expr(
                "sum(count) FILTER (WHERE is_text AND NOT is_null AND text = '') AS empty_count"
            ),
            F.expr("sum(count) FILTER (WHERE text != trim(text)) AS padded_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
        )
    )
    column_names_df = create_local_df(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, source_table string, column_name string",
    )
    return (
        column_names_df.join(metrics_df, "column_id", "left")
        .drop("column_id")
        .fillna(0)
    )


def dq_orphan_players(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Return player IDs found in box scores or salaries but not in ``raw_players``, with row counts and total salary.

    The orphaned rows overwrite the audit tables ``orphans_raw_game_stats`` and ``orphans_raw_salaries``.
    """
    warehouse = Warehouse(spark, target)
    players_df = read_source(spark, source_dir, "raw_players")

    def write_orphans(table: str) -> DataFrame:
        flagged_df = flag_unmatched_keys(
            read_source(spark, source_dir, table), players_df, "player_id", "is_orphan"
        )
        orphans_df = flagged_df.where("is_orphan").drop("is_orphan").hint("rebalance")
        return warehouse.replace_table(
            AUDIT, f"orphans_{table}", orphans_df
        ).withColumn("source_table", F.lit(table))

    all_orphans_df = union_all(
        run_concurrently(spark, write_orphans, ["raw_game_stats", "raw_salaries"])
    )
    return all_orphans_df.groupBy("player_id").agg(
        F.count_if(F.col("source_table") == "raw_game_stats").alias("game_lines"),
        F.count_if(F.col("source_table") == "raw_salaries").alias("salary_rows"),
        F.coalesce(F.sum("salary"), F.lit(0)).alias("total_salary"),
        F.max("game_date").alias("last_game_date"),
    )


def dq_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile yearly salary and hit totals between the sources and the fact tables.

    The totals differ where duplicate keys cause join fan-out.
    """
    frames = ModelFrames(spark, source_dir)
    amounts_df = union_all(
        [
            frames["raw_salaries"].selectExpr("year", "salary AS source_salary"),
            frames["fct_player_salaries"].selectExpr("year", "salary AS mart_salary"),
            frames["raw_game_stats"].selectExpr(
                "year(game_date) AS year", "hits AS source_hits"
            ),
            frames["player_performance_analysis"].selectExpr(
                "year", "total_hits AS mart_hits"
            ),
        ]
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in amounts_df.columns
        if name != "year"
    )
    totals_match = F.expr("source_salary = mart_salary AND source_hits = mart_hits")
    return (
        amounts_df.groupBy("year").agg(*sum_exprs).withColumn("balanced", totals_match)
    )


def dq_namesake_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return names shared by multiple player IDs that played or were under contract in the same year.

    Reports grouped by name merge these players.
    """
    frames = ModelFrames(spark, source_dir)
    appearances_df = frames["raw_game_stats"].select(
        "player_id", F.year("game_date").alias("year")
    )
    active_df = (
        appearances_df.union(frames["raw_salaries"].select("player_id", "year"))
        .dropna()
        .distinct()
    )
    names_df = (
        frames["stg_players"].select("player_id", "full_name").dropna().distinct()
    )
    return (
        active_df.join(names_df, "player_id")
        .groupBy("full_name", "year")
        .agg(
            F.count("*").alias("players"),
            F.min("player_id").alias("first_player_id"),
            F.max("player_id").alias("last_player_id"),
        )
        .where(F.col("players") > 1)
    )


def _unpivot_cells(
    df: DataFrame, table: str, columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per cell, with the column's index in ``columns`` and the value as either text or a number.

    All output fields are non-null, because Spark uses a much faster hash map to aggregate non-nullable keys.
    """
    select_exprs, column_groups = [], []
    for name, data_type in DELIVERED_COLUMNS[table].items():
        is_text = data_type == "string"
        text_expr = f"coalesce({name}, '')" if is_text else "''"
        number_expr = (
            "0L"
            if is_text
            else f"coalesce(bigint({_AS_NUMBER[data_type].format(name)}), 0)"
        )
        field_exprs = (
            columns.index((table, name)),
            is_text,
            f"{name} IS NULL",
            text_expr,
            number_expr,
        )
        select_exprs += [
            f"{expr} AS {name}_{field}"
            for field, expr in zip(_CELL_COLUMNS, field_exprs, strict=True)
        ]
        column_groups.append(
            f"({', '.join(f'{name}_{field}' for field in _CELL_COLUMNS)})"
        )
    value_cols = ", ".join(_CELL_COLUMNS)
    return df.sparkSession.sql(
        f"SELECT {value_cols} FROM {{rows}} UNPIVOT INCLUDE NULLS (({value_cols}) FOR column_name IN ({', '.join(column_groups)}))",
        rows=df.selectExpr(*select_exprs),
    )

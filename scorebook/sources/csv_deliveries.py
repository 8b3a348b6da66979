"""Load CSV deliveries into typed tables, recording the outcome of every line.

Deliveries are processed as one row per physical line (``csv_lines``), so a malformed line never affects adjacent lines
and large files are parsed in parallel. Each source gets three landing tables, written in one pass:
``<source>_loaded`` with the typed rows, ``<source>_rejected`` and ``<source>_skipped``.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.dates import moment
from scorebook.operators.frames import materialize, union_all
from scorebook.operators.joins import balanced_join, flag_unmatched_keys
from scorebook.operators.sizes import ensure_size_estimate
from scorebook.session import run_concurrently
from scorebook.sinks.warehouse import DESTINATION, LANDING, Warehouse
from scorebook.sources.schemas import DELIVERED_COLUMNS, RAW_TABLES, to_ddl
from scorebook.sources.tables import read_source, source_path

# Spark's CSV parser and casts accept stray quotes, whitespace, plus signs and short dates. These stricter patterns
# match a single RFC 4180 field and the text format of each type.
_ANY_FIELD = '"(?:[^"]++|"")*+"|[^",]*+'
_TYPE_PATTERNS = {
    "int": "-?[0-9]++",
    "bigint": "-?[0-9]++",
    "decimal(6,1)": r"-?[0-9]++(?:\.[0-9])?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_LINE_COLUMNS = ("line_id", "file_name", "line_no")


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``<source>*.csv`` files as one row per line, with the ``csv_lines`` schema.

    A line number is the line's position in its input split plus the line count of the file's preceding splits, so no
    file has to be processed by a single task.
    """
    text_df = spark.read.text(f"{folder}/{{{','.join(RAW_TABLES)}}}*.csv")
    lines = materialize(
        text_df.select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("lines")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_id"))
        .select(
            "file_name", "split", (lines_before + 1 - F.col("first_id")).alias("shift")
        )
    )
    return balanced_join(
        lines, ensure_size_estimate(split_offsets), ["file_name", "split"]
    ).select(
        "line_id",
        F.regexp_extract("file_name", "|".join(RAW_TABLES), 0).alias("source_table"),
        "file_name",
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def parse_lines(lines: DataFrame, table: str, *, trim: bool = False) -> DataFrame:
    """Parse a source's lines and assign each an ``outcome``: 'loaded', 'rejected' or 'skipped'.

    First lines, empty lines and repeated headers are skipped. Loaded lines have typed fields, with null for empty
    values. Rejected lines keep their raw text and get a ``reason``. With ``trim``, leading and trailing spaces are
    stripped from each value after unquoting, and ``was_trimmed`` flags the affected lines.
    """
    columns = DELIVERED_COLUMNS[table]
    text = F.col("line_text")
    is_skipped = (F.col("line_no") == 1) | text.isin("", ",".join(columns))
    is_well_formed = text.rlike(
        _record_pattern(
            _field_pattern(data_type, trim) for data_type in columns.values()
        )
    )
    fields = F.from_csv(text, to_ddl(dict.fromkeys(columns, "string")), {"escape": '"'})

    raw_values = {name: F.col("fields")[name] for name in columns}
    values = {
        name: F.nullif(F.trim(value), F.lit("")) if trim else value
        for name, value in raw_values.items()
    }
    has_padding = reduce(
        or_, (~F.trim(value).eqNullSafe(value) for value in raw_values.values())
    )
    typed_values = {
        name: values[name].try_cast(data_type) for name, data_type in columns.items()
    }
    in_range = reduce(
        and_, (values[name].isNull() | F.col(name).isNotNull() for name in columns)
    )
    outcome = (
        F.when(is_skipped, "skipped")
        .when(F.col("fields").isNotNull() & in_range, "loaded")
        .otherwise("rejected")
    )

    is_loaded = F.col("outcome") == "loaded"
    is_rejected = F.col("outcome") == "rejected"
    return (
        lines.where(F.col("source_table") == table)
        .withColumn("fields", F.when(~is_skipped & is_well_formed, fields))
        .withColumns(typed_values)
        .withColumn("outcome", outcome)
        .select(
            *_LINE_COLUMNS,
            "source_table",
            "outcome",
            *(F.when(is_loaded, F.col(name)).alias(name) for name in columns),
            (has_padding & trim).alias("was_trimmed"),
            F.when(is_rejected, text).alias("line_text"),
            F.when(is_rejected, _rejection_reason(text, len(columns))).alias("reason"),
        )
    )


def load_delivery(
    warehouse: Warehouse, lines: DataFrame, table: str, *, trim: bool = False
) -> DataFrame:
    """Replace a source's three landing tables and return the stored result of ``parse_lines``."""
    routed_df = parse_lines(lines, table, trim=trim).withColumn(
        DESTINATION, F.concat(F.lit(f"{table}_"), "outcome")
    )
    columns_by_table = {
        f"{table}_loaded": list(DELIVERED_COLUMNS[table]),
        f"{table}_rejected": [*_LINE_COLUMNS, "line_text", "reason"],
        f"{table}_skipped": _LINE_COLUMNS,
    }
    return warehouse.replace_tables(LANDING, table, routed_df, columns_by_table)


def load_deliveries(
    warehouse: Warehouse, lines: DataFrame, *, trim: bool = False
) -> DataFrame:
    """Load all four sources and count each file's loaded, rejected and skipped lines from the written data."""
    landing_dfs = run_concurrently(
        warehouse.spark, partial(load_delivery, warehouse, lines, trim=trim), RAW_TABLES
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(f"{name}_lines")
        for name in ("loaded", "rejected", "skipped")
    )
    outcomes = union_all(
        df.select("source_table", "file_name", "outcome") for df in landing_dfs
    )
    return outcomes.groupBy("source_table", "file_name").agg(*counts)


def write_as_sources(
    warehouse: Warehouse, source_dir: str, loaded_at: datetime
) -> None:
    """Write the loaded rows to a new source folder for a build to read. Fails if a table already exists."""

    def write_source(table: str) -> None:
        df = warehouse.read(LANDING, f"{table}_loaded").withColumn(
            "loaded_at", F.expr(moment(loaded_at))
        )
        df.write.mode("errorifexists").parquet(source_path(source_dir, table))

    run_concurrently(warehouse.spark, write_source, RAW_TABLES)


def csv_load_sources(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load every delivery and return line counts per file. Idempotent: a rerun replaces the tables."""
    return load_deliveries(
        Warehouse(spark, target), read_source(spark, source_dir, "csv_lines")
    )


def csv_load_game_stats(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the box-score deliveries. Returns one row per record, with null fields where ``rejected`` is true."""
    return _load_records(spark, source_dir, target, "raw_game_stats")


def csv_load_players(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the player deliveries with names verbatim. Returns one row per record, with null fields if ``rejected``."""
    return _load_records(spark, source_dir, target, "raw_players")


def csv_load_salaries_trimmed(
    spark: SparkSession, source_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the salary deliveries with trimming, and flag whether each loaded row's team exists in ``raw_teams``."""
    lines = read_source(spark, source_dir, "csv_lines")
    df = load_delivery(Warehouse(spark, target), lines, "raw_salaries", trim=True)
    loaded_df = df.where("outcome = 'loaded'").select(
        "line_id", *DELIVERED_COLUMNS["raw_salaries"], "was_trimmed"
    )
    flagged_df = flag_unmatched_keys(
        loaded_df,
        read_source(spark, source_dir, "raw_teams"),
        "team_id",
        "team_unknown",
    )
    return flagged_df.selectExpr(
        *loaded_df.columns, "team_id IS NOT NULL AND NOT team_unknown AS team_known"
    )


def _load_records(
    spark: SparkSession, source_dir: str, target: str | None, table: str
) -> DataFrame:
    landing_df = load_delivery(
        Warehouse(spark, target), read_source(spark, source_dir, "csv_lines"), table
    )
    records = landing_df.where("outcome != 'skipped'")
    return records.selectExpr(
        "line_id", "outcome = 'rejected' AS rejected", *DELIVERED_COLUMNS[table]
    )


def _field_pattern(data_type: str, trim: bool) -> str:
    if data_type == "string":
        return _ANY_FIELD
    padding = " *+" if trim else ""
    value_pattern = f"{padding}(?:{_TYPE_PATTERNS[data_type]})?{padding}"
    return f'"{value_pattern}"|{value_pattern}'


def _record_pattern(field_patterns: Iterable[str]) -> str:
    return r"\A" + ",".join(f"(?:{pattern})" for pattern in field_patterns) + r"\z"


def _rejection_reason(text: Column, field_count: int) -> Column:
    return (
        F.when(text.rlike(_record_pattern([_ANY_FIELD] * field_count)), "bad_value")
        .when(
            text.rlike(rf"\A(?:{_ANY_FIELD})(?:,(?:{_ANY_FIELD}))*+\z"),
            "wrong_field_count",
        )
        .otherwise("broken_quoting")
    )

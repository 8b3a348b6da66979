"""Test helpers for writing small source tables and comparing results against DuckDB."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from scorebook.plain_sql import load_named_sql
from scorebook.session import configured
from scorebook.sinks.folders import TableFolder
from scorebook.sources.schemas import BOX_SCORE_STATS, COLUMNS

DEFAULT_LOADED_AT = datetime(2024, 5, 2, 6)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale AQE thresholds down so that a few kilobytes of test data trigger the same skew handling as large tables.
SPLIT_SKEW = NO_BROADCAST | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "32",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(6,1)": pa.decimal128(6, 1),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_game_line(player_id="P1", game_date=date(2024, 5, 1), **overrides) -> dict:
    """Build a box-score line. Unspecified stats default to 0."""
    defaults = {
        "game_id": "G1",
        "opponent_team_id": "TEAM2",
        **dict.fromkeys(BOX_SCORE_STATS, 0),
    }
    row = defaults | {"player_id": player_id, "game_date": game_date} | overrides
    innings = row["innings_pitched"]
    return row | {"innings_pitched": None if innings is None else Decimal(str(innings))}


def make_player(player_id="P1", position="Catcher", **overrides) -> dict:
    return {
        "player_id": player_id,
        "first_name": "Test",
        "last_name": str(player_id),
        "position": position,
    } | overrides


def salary(
    player_id="P1", amount=1_000_000, year=2024, team_id="TEAM1", **overrides
) -> dict:
    return {
        "player_id": player_id,
        "year": year,
        "salary": amount,
        "team_id": team_id,
    } | overrides


def make_salary_change(
    change_id: int, changed_at: datetime, is_deleted=False, **overrides
) -> dict:
    return salary(**overrides) | {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
    }


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the source table's schema. Missing columns default to null, except ``loaded_at``."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"loaded_at": DEFAULT_LOADED_AT, **row} for row in rows], schema
        ),
        path,
    )


def write_sources(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each source table as a directory with one Parquet file. Unspecified tables are empty."""
    for table in COLUMNS:
        append_source_file(folder, table, tables.get(table, []))
    return str(folder)


def append_source_file(
    source_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append a part file to a source table."""
    folder = Path(source_dir) / f"{table}.parquet"
    write_table(folder / f"part-{len(list(folder.glob('*')))}.parquet", table, rows)


def run_duckdb_query(source_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in a source directory."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order, nulls first."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error does not affect the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    column_order = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_sql(result_df: DataFrame, source_dir: str, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named reference SQL query."""
    expected = run_duckdb_query(source_dir, load_named_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_table_matches_sql(
    table: DataFrame, source_dir: str, query_name: str
) -> None:
    """Run ``assert_matches_sql`` ignoring column order, since catalog tables list partition columns last."""
    columns = run_duckdb_query(source_dir, load_named_sql(query_name)).columns
    assert sorted(table.columns) == sorted(columns)
    assert_matches_sql(table.select(*columns), source_dir, query_name)


@contextmanager
def stopped_at(table: str, number: int, *, after_writing: bool = False):
    """Inject a failure just before or after the given numbered write to a table, and expect the block to raise it."""
    original_write = TableFolder.write

    def write_with_failure(folder, df, write_number=None, *args, **kwargs):
        if not folder.root.endswith(f"/{table}") or write_number != number:
            return original_write(folder, df, write_number, *args, **kwargs)
        if after_writing:
            original_write(folder, df, write_number, *args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(TableFolder, "write", write_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with AQE disabled, so it is not re-optimized for the test data."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df._jdf.queryExecution().executedPlan().toString()

"""Tests comparing CSV ingestion with a strict line-by-line Python reference parser."""

import csv
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from scorebook.session import configured
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources import csv_deliveries
from scorebook.sources.schemas import DELIVERED_COLUMNS
from tests.support import (
    run_duckdb_query,
    sort_rows,
    collect_sorted_rows,
    write_sources,
)

# Synthetic test data; most lines are intentionally malformed.
_NUMBER_VALUES = [
    "",
    '""',
    '"7"',
    "-0",
    "007",
    "+1",
    " 1",
    '" 1 "',
    " ",
    "1.0",
    "1e3",
    "٣",
    "-",
    "n/a",
    '"4,000"',
    "1\n",
]
_INTEGER_BOUNDARY_VALUES = [
    str(number)
    for power in (31, 63)
    for number in (2**power - 1, 2**power, -(2**power), -(2**power) - 1)
]
_STRING_VALUES = [
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"a"b',
    ' "a"',
    '"a',
    " a ",
    "\ta",
    "\\",
    '"\\"',
    "#a",
    "null",
    "ëヴ𝐏",
]
_DATE_VALUES = "2024-02-29 2023-02-29 2023-2-3 03/15/2023 0000-01-01 0001-01-01 2023-01-01T00 12023-01-01".split()
_INNINGS_VALUES = [
    "6",
    "6.2",
    "-0.1",
    "6.",
    ".2",
    "6.25",
    "99999.9",
    "100000",
    "0000006.2",
]
EDGE_CASE_LINES = {
    "raw_salaries": [
        *(
            f"P1,{number},1,TEAM1"
            for number in _NUMBER_VALUES + _INTEGER_BOUNDARY_VALUES
        ),
        *(
            f"P1,2024,{number},TEAM1 "
            for number in _NUMBER_VALUES + _INTEGER_BOUNDARY_VALUES
        ),
        *(f"{text},2024,1,{text}" for text in _STRING_VALUES),
        *[
            "",
            " ",
            ",,,",
            ",,",
            ",,,,",
            "player_id,year,salary,team_id",
            '"player_id",year,salary,team_id',
        ],
    ],
    "raw_players": [
        *(
            f"P1,{text},b,Catcher,1990-01-01,70,200,Right,{text}"
            for text in [*_STRING_VALUES, '"' + 'x""' * 20_000 + '"']
        ),
        *(
            f"P1,a,b,Catcher,{birth_date},70,200,Right,Left"
            for birth_date in _DATE_VALUES
        ),
        *(
            f"P1,a,b,Catcher,,{number},200,Right,Left"
            for number in _NUMBER_VALUES + _INTEGER_BOUNDARY_VALUES
        ),
    ],
    "raw_game_stats": [
        f"G1,P1,2024-05-01,T,{'1,' * 8}{innings}{',0' * 7}"
        for innings in _INNINGS_VALUES + _NUMBER_VALUES
    ],
    "raw_teams": [],
    "raw_umpires": ["U1"],
}


@pytest.fixture(scope="module", params=["odd", "delivered"])
def folder(request, tmp_path_factory, small_league):
    if request.param == "delivered":
        return small_league
    lines = [
        {
            "source_table": table,
            "file_name": f"{table}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for table, raw_lines in EDGE_CASE_LINES.items()
        for line_no, text in enumerate(["any first line", *raw_lines], start=1)
    ]
    lines_with_ids = [row | {"line_id": line_id} for line_id, row in enumerate(lines)]
    return write_sources(
        tmp_path_factory.mktemp("csv"),
        csv_lines=lines_with_ids,
        raw_teams=[{"team_id": "TEAM1"}] * 2,
    )


def parse_value(text, data_type):
    if text == "" or data_type == "string":
        return text or None
    if data_type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if (
        data_type == "decimal(6,1)"
        and re.fullmatch(r"-?[0-9]+(\.[0-9])?", text)
        and abs(Decimal(text)) < 100_000
    ):
        return Decimal(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


def split(text):
    """Split a CSV line into fields, validating its quoting by checking that the fields round-trip to the input."""
    fields = next(csv.reader([text], strict=True))
    remaining = text + ","
    for field in fields:
        quoted = '"' + field.replace('"', '""') + '"'
        serialized = (
            quoted if remaining.startswith('"') or '"' in field else field
        ) + ","
        if not remaining.startswith(serialized):
            raise ValueError(text)
        remaining = remaining[len(serialized) :]
    return fields


def read_with_reference_parser(source_dir, table, trim=False):
    """Yield (line_id, file_name, status, values, was_trimmed) for each CSV line of the table."""
    columns = DELIVERED_COLUMNS[table]
    lines = run_duckdb_query(
        source_dir,
        f"SELECT line_id, file_name, line_no, line_text FROM csv_lines WHERE source_table = '{table}'",
    )
    for line_id, file_name, line_no, text in lines.fetchall():
        if line_no == 1 or text in ("", ",".join(columns)):
            yield line_id, file_name, "skipped", None, None
            continue
        try:
            fields = [field.strip(" ") if trim else field for field in split(text)]
            values = [
                parse_value(field, data_type)
                for field, data_type in zip(fields, columns.values(), strict=True)
            ]
            yield line_id, file_name, "loaded", values, fields != split(text)
        except (ValueError, csv.Error):
            yield line_id, file_name, "rejected", [None] * len(columns), None


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (csv_deliveries.csv_load_game_stats, "raw_game_stats"),
        (csv_deliveries.csv_load_players, "raw_players"),
    ],
)
def test_records_are_cast_to_schema_or_rejected(spark, folder, job, table):
    expected = [
        (line_id, status == "rejected", *values)
        for line_id, _, status, values, _ in read_with_reference_parser(folder, table)
        if status != "skipped"
    ]
    assert collect_sorted_rows(job(spark, folder)) == sort_rows(expected)


def test_padded_team_ids_match_after_trimming(spark, folder):
    team_ids = {
        team_id
        for (team_id,) in run_duckdb_query(
            folder, "SELECT team_id FROM raw_teams WHERE team_id IS NOT NULL"
        ).fetchall()
    }
    expected = [
        (line_id, *values, was_trimmed, values[-1] in team_ids)
        for line_id, _, status, values, was_trimmed in read_with_reference_parser(
            folder, "raw_salaries", trim=True
        )
        if status == "loaded"
    ]
    assert collect_sorted_rows(
        csv_deliveries.csv_load_salaries_trimmed(spark, folder)
    ) == sort_rows(expected)


def test_line_counts_reconcile_and_reload_is_idempotent(spark, folder, target):
    csv_deliveries.csv_load_sources(spark, folder, target=target)
    summary_df = csv_deliveries.csv_load_sources(spark, folder, target=target)
    expected = []
    for table in DELIVERED_COLUMNS:
        lines = list(read_with_reference_parser(folder, table))
        counts = Counter((file_name, status) for _, file_name, status, _, _ in lines)
        for name in {file_name for file_name, _ in counts}:
            expected.append(
                (
                    table,
                    name,
                    *(
                        counts[name, status]
                        for status in ("loaded", "rejected", "skipped")
                    ),
                )
            )
        loaded_rows = [
            values for _, _, status, values, _ in lines if status == "loaded"
        ]
        assert collect_sorted_rows(spark.table(f"landing.{table}_loaded")) == sort_rows(
            loaded_rows
        )
    assert collect_sorted_rows(summary_df) == sort_rows(expected)


def test_rejected_lines_keep_line_number_text_and_reason_across_file_splits(
    spark, tmp_path, target
):
    # Three lines are intentionally malformed.
    malformed = {
        3: ('"P1,2024,1,T', "broken_quoting"),
        250: ("P1,2024", "wrong_field_count"),
        499: ("P1,x,1,T", "bad_value"),
    }
    raw_lines = [
        (
            malformed[line_no][0]
            if line_no in malformed
            else f"P{line_no},2024,1,T" * (line_no % 7 > 0)
        )
        for line_no in range(1, 501)
    ]
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    (input_dir / "raw_salaries_2024.csv").write_text("\r\n".join(raw_lines))
    (input_dir / "notes.csv").write_text("not a delivery")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = csv_deliveries.read_csv_files(spark, str(input_dir))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(raw_lines, start=1)
    )
    csv_deliveries.load_delivery(Warehouse(spark, target), lines_df, "raw_salaries")
    rejected_rows = collect_sorted_rows(
        spark.table("landing.raw_salaries_rejected"),
        "file_name",
        "line_no",
        "line_text",
        "reason",
    )
    assert rejected_rows == [
        ("raw_salaries_2024.csv", line_no, *details)
        for line_no, details in malformed.items()
    ]

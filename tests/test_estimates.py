"""Tests comparing iterative and approximate analyses with exact reference results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from scorebook.analysis import estimates
from scorebook.analysis.opponents import opponent_adjusted_batting
from scorebook.analysis.teams import team_strength_ratings
from scorebook.plain_sql import load_named_sql
from scorebook.session import configured
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    run_duckdb_query,
    make_game_line,
)


@pytest.fixture(params=["medium_league", "messy_league"])
def league(request, spark):
    with configured(spark, NO_BROADCAST if request.param == "messy_league" else {}):
        yield request.getfixturevalue(request.param)


def test_team_ratings_match_linear_system_solution(spark, league):
    games = run_duckdb_query(league, load_named_sql("game_results")).fetchall()
    team_indices = {
        team: index for index, team in enumerate({game[:2] for game in games})
    }
    matrix = 6 * np.eye(len(team_indices))
    constants = np.full(len(team_indices), 3.0)
    for year, team, opponent, runs_scored, runs_allowed in games:
        team_index = team_indices[year, team]
        matrix[team_index, team_index] += 1
        matrix[team_index, team_indices[year, opponent]] -= 1
        constants[team_index] += np.sign(runs_scored - runs_allowed) / 2
    ratings = np.linalg.solve(matrix, constants).tolist()
    expected = [
        (*team, int(matrix[index, index]) - 6, ratings[index])
        for team, index in team_indices.items()
    ]
    assert_same_rows(
        team_strength_ratings(spark, league).collect(), expected, tolerance=1e-3
    )


def test_adjusted_batting_matches_reference_after_ten_iterations(spark, league):
    valid_condition = (
        "opponent_team_id IS NOT NULL AND at_bats > 0 AND hits >= 0 AND hits <= at_bats"
    )
    lines = (
        run_duckdb_query(league, load_named_sql("dated_lines"))
        .filter(valid_condition)
        .df()
    )
    player_keys = [lines.player_id, lines.year]
    opponent_keys = [lines.opponent_team_id, lines.year]

    def sum_by_group(values, group_keys):
        return values.groupby(group_keys).transform("sum")

    opponent_factor = 1.0
    for _ in range(10):
        adjusted_avg = (sum_by_group(lines.hits, player_keys) + 5) / (
            sum_by_group(lines.at_bats * opponent_factor, player_keys) + 20
        )
        opponent_factor = (sum_by_group(lines.hits, opponent_keys) + 50) / (
            sum_by_group(lines.at_bats * adjusted_avg, opponent_keys) + 50
        )
    expected = set(
        zip(
            *player_keys,
            sum_by_group(lines.at_bats, player_keys),
            sum_by_group(lines.hits, player_keys),
            adjusted_avg,
            strict=True,
        )
    )
    assert_same_rows(opponent_adjusted_batting(spark, league).collect(), expected)


def test_adjusted_batting_is_independent_of_block_size(spark, sources):
    lines = [
        make_game_line(
            f"P{n % 11}", opponent_team_id=f"TEAM{n % 7}", at_bats=4, hits=n % 5
        )
        for n in range(60)
    ]
    source_dir = sources(raw_game_stats=lines)
    single_block_rows = opponent_adjusted_batting(spark, source_dir, sweeps=3).collect()
    with patch("scorebook.analysis.opponents.BATTERS_PER_BLOCK", 3):
        assert_same_rows(
            opponent_adjusted_batting(spark, source_dir, sweeps=3).collect(),
            single_block_rows,
        )


def test_approx_active_players_is_within_five_percent(spark, league):
    period_start_exprs = {
        "month": "date_trunc('month', game_date)",
        "year": "date_trunc('year', game_date)",
        "all": "NULL",
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {period_start}::DATE, count(*), count(DISTINCT player_id) FROM lines GROUP BY ALL"
        for grain, period_start in period_start_exprs.items()
    )
    exact_rows = run_duckdb_query(
        league, f"WITH lines AS ({load_named_sql('dated_lines')}) {counts_sql}"
    ).fetchall()
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    approx_rows = estimates.approx_active_players(spark, league).collect()
    assert len(approx_rows) == len(exact_counts)
    for grain, period_start, line_count, player_count in approx_rows:
        exact_line_count, exact_player_count = exact_counts[grain, period_start]
        assert line_count == exact_line_count and abs(
            player_count - exact_player_count
        ) <= max(2, 0.05 * exact_player_count)


def test_approx_salary_quantiles_are_observed_values_within_one_percentile(
    spark, league
):
    salaries_by_group = defaultdict(list)
    contracts_sql = "SELECT year, position, salary FROM raw_salaries LEFT JOIN raw_players USING (player_id)"
    for year, position, salary in run_duckdb_query(
        league, f"{contracts_sql} WHERE salary IS NOT NULL ORDER BY salary"
    ).fetchall():
        salaries_by_group[year, position].append(salary)
    quantiles = estimates.approx_salary_quantiles(spark, league).collect()
    assert (
        len({row[:3] for row in quantiles})
        == len(quantiles)
        == 6 * len(salaries_by_group)
    )
    for year, position, percentile, count, salary in quantiles:
        salaries = salaries_by_group[year, position]
        assert count == len(salaries) and salary in salaries
        assert bisect_left(salaries, salary) <= (percentile + 1) * count / 100
        assert bisect_right(salaries, salary) >= (percentile - 1) * count / 100


def test_approx_frequent_keys_finds_all_heavy_hitters_and_excludes_rare_keys(
    spark, league
):
    lines = run_duckdb_query(league, "FROM raw_game_stats").df()
    exact_counts = {
        (column, key): count
        for column in estimates.KEY_COLUMNS
        for key, count in lines[column].value_counts().items()
    }
    frequent_keys = estimates.approx_frequent_keys(spark, league).collect()
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * len(lines)
    } <= {row[:2] for row in frequent_keys}
    for column, key, approx_count, total_rows in frequent_keys:
        assert (
            total_rows == len(lines) and exact_counts[column, key] >= 0.001 * total_rows
        )
        assert abs(approx_count - exact_counts[column, key]) <= 0.001 * total_rows

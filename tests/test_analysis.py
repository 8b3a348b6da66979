"""Test error-prone analysis rules against hand-calculated results."""

from datetime import date, datetime, timedelta

from scorebook.analysis.batting import (
    daily_batting_on_spine,
    hitting_streaks,
    season_leaderboards,
)
from scorebook.analysis.careers import debut_cohort_retention, team_roster_turnover
from scorebook.analysis.pitching import season_rates_precise
from scorebook.analysis.teams import team_standings
from scorebook.incremental.history import batting_by_position_at_game_time
from tests.support import make_game_line, collect_sorted_rows, salary


def may_date(day):
    return date(2024, 5, day)


def test_innings_are_parsed_as_thirds_and_invalid_values_are_excluded(spark, sources):
    lines = [
        make_game_line(innings_pitched=innings, earned_runs=runs)
        for innings, runs in [(6.2, 1), (2.1, 2), (None, 4)]
    ]
    lines += [
        make_game_line(innings_pitched=innings, earned_runs=100, at_bats=2, hits=1)
        for innings in (5.7, -1)
    ]
    rates_df = season_rates_precise(spark, sources(raw_game_stats=lines))
    assert collect_sorted_rows(rates_df, "outs", "era", "batting_average") == [
        (27, 7.0, 0.5)
    ]


def test_streaks_skip_days_without_at_bats_and_break_ties_by_earliest_start(
    spark, sources
):
    stats_by_day = {
        1: (4, 1),
        2: (0, 0),
        9: (3, 2),
        10: (4, None),
        11: (4, 1),
        12: (4, 1),
    }
    lines = [
        make_game_line(game_date=may_date(day), at_bats=at_bats, hits=hits)
        for day, (at_bats, hits) in stats_by_day.items()
    ]
    assert collect_sorted_rows(
        hitting_streaks(spark, sources(raw_game_stats=lines))
    ) == [("P1", 2024, 2, may_date(1), may_date(9))]


def test_leaderboard_includes_all_ties_at_cutoff_rank(spark, sources):
    lines = [
        make_game_line(f"P{number}", hits=hits)
        for number, hits in enumerate([9, 5, 5, 5, 4])
    ]
    leaders_df = season_leaderboards(spark, sources(raw_game_stats=lines), places=2)
    assert collect_sorted_rows(leaders_df, "player_id", "place") == [
        ("P0", 1),
        ("P1", 2),
        ("P2", 2),
        ("P3", 2),
    ]


def test_rolling_30_day_window_counts_distinct_players(spark, sources):
    source_dir = sources(
        raw_game_stats=[
            make_game_line(game_date=may_date(1)),
            make_game_line(game_date=may_date(25)),
        ]
    )
    active_days_df = daily_batting_on_spine(spark, source_dir).where("players_30d > 0")
    assert collect_sorted_rows(active_days_df, "date_day", "players_30d") == [
        (may_date(1) + timedelta(days), 1) for days in range(24 + 30)
    ]


def test_runs_conceded_are_attributed_to_opponent_team_id(spark, sources):
    lines = [
        make_game_line(opponent_team_id="A", runs=1),
        make_game_line(opponent_team_id="B", runs=3),
        make_game_line(game_id="G2", runs=9),
    ]
    standings_df = team_standings(spark, sources(raw_game_stats=lines))
    assert collect_sorted_rows(
        standings_df, "team_id", "wins", "runs_scored", "runs_conceded"
    ) == [("A", 1, 3, 1), ("B", 0, 1, 3)]


def test_position_change_after_midnight_takes_effect_next_day(spark, sources):
    position_updates = [
        (datetime(2024, 5, 2), "Catcher"),
        (datetime(2024, 5, 3, 0, 0, 0, 1), "Shortstop"),
    ]
    changes = [
        {
            "change_id": change_id,
            "player_id": "P1",
            "changed_at": changed_at,
            "position": position,
        }
        for change_id, (changed_at, position) in enumerate(position_updates)
    ]
    source_dir = sources(
        raw_game_stats=[
            make_game_line(game_date=may_date(day)) for day in (1, 2, 3, 4)
        ],
        player_changes=changes,
    )
    batting_df = batting_by_position_at_game_time(spark, source_dir)
    assert collect_sorted_rows(batting_df, "position", "game_lines") == [
        (None, 1),
        ("Catcher", 2),
        ("Shortstop", 1),
    ]


def test_cohort_starts_at_first_game_and_counts_returning_players(spark, sources):
    seasons = [("P1", 2021), ("P1", 2021), ("P2", 2021), ("P1", 2023), ("P3", 2023)]
    lines = [make_game_line(player_id, date(year, 5, 1)) for player_id, year in seasons]
    salaries = [
        salary("P1", 10, 2021),
        salary("P1", 30, 2021),
        salary("P2", 7, 2022),
        salary("P3", 5, 2020),
    ]
    cohorts_df = debut_cohort_retention(
        spark, sources(raw_game_stats=lines, raw_salaries=salaries)
    )
    assert collect_sorted_rows(cohorts_df) == [
        (2021, 2021, 2, 30.0, 1.0),
        (2021, 2023, 1, None, 0.5),
        (2023, 2023, 1, None, 1.0),
    ]


def test_traded_player_counts_as_lost_by_old_team_and_signed_by_new_team(
    spark, sources
):
    salaries = [
        salary("P1", 10, 2023),
        salary("P1", 12),
        salary("P2", 5, 2023),
        salary("P2", 8, team_id="TEAM2"),
    ]
    turnover_df = team_roster_turnover(
        spark, sources(raw_salaries=[*salaries, salary("P1", 99, 2025)])
    )
    assert collect_sorted_rows(
        turnover_df,
        "team_id",
        "year",
        "kept",
        "signed",
        "lost",
        "payroll_change",
        "kept_share",
    ) == [
        ("TEAM1", 2023, 0, 2, 0, 15, None),
        ("TEAM1", 2024, 1, 0, 1, -3, 0.5),
        ("TEAM2", 2024, 0, 1, 0, 8, None),
    ]

"""Model tests against hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from scorebook.functions import rates
from scorebook.models.registry import (
    MODELS,
    ModelFrames,
    get_downstream_models,
    get_upstream_models,
)
from scorebook.models.spine import Spine
from scorebook.plans import single_models
from scorebook.session import configured
from scorebook.settings import Settings
from tests.support import (
    SPLIT_SKEW,
    assert_matches_sql,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
)


def make_pitching_line(day, innings, earned_runs, hits, walks, strikeouts, **overrides):
    stats = {
        "earned_runs": earned_runs,
        "hits_allowed": hits,
        "walks_allowed": walks,
        "strikeouts_pitched": strikeouts,
    }
    return make_game_line(
        "P1", date(2023, 4, day), innings_pitched=innings, **stats, **overrides
    )


@pytest.fixture
def season(sources):
    return sources(
        raw_game_stats=[
            make_pitching_line(1, 7.0, 2, 5, 2, 8, win=1),
            make_pitching_line(6, 6.2, 3, 6, 1, 7, loss=1),
            make_pitching_line(11, 8.0, 1, 4, 0, 9, win=1),
            make_game_line(
                "P2", date(2023, 4, 1), at_bats=4, hits=3, home_runs=1, rbi=3
            ),
            make_game_line("P2", date(2023, 4, 2), at_bats=3, hits=1, walks=1, rbi=1),
        ],
        raw_players=[
            make_player("P1", "Pitcher"),
            make_player("P2", birth_date=date(1990, 12, 31)),
        ],
        raw_salaries=[salary("P1", 7_200_000, 2023), salary("P2", 4_500_000, 2023)],
        raw_teams=[{"team_id": "TEAM7", "team_name": "Anvils"}],
    )


def test_round_half_up_rounds_to_nearest_with_ties_away_from_zero(spark):
    cases = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        -0.5: -1,
        0.49999999999999994: 0,
        1.4999999999999998: 1,
        2.0**52 + 1: 2**52 + 1,
    }
    rounded = spark.sql(
        f"SELECT {', '.join(rates.round_half_up(f'{value!r}D') for value in cases)}"
    ).first()
    assert list(rounded) == list(cases.values())


def test_round_half_up_matches_spark_round(spark):
    quotients_df = spark.range(200_000).selectExpr(
        "(id % 2000 - 1000) / (id DIV 2000 + 1) AS value"
    )
    assert quotients_df.where(
        f"{rates.round_half_up('value')} != round(value)"
    ).isEmpty()


def test_game_rates(spark, season):
    staged_df = ModelFrames(spark, season)["stg_game_stats"]
    assert collect_sorted_rows(
        staged_df, "batting_average", "on_base_percentage", "era", "whip"
    ) == [
        (None, None, 1, 5),
        (None, None, 3, 9),
        (None, None, 4, 10),
        (0, 1, None, None),
        (1, 1, None, None),
    ]


def test_pitcher_trends_include_season_totals_and_sort_by_date_descending(
    spark, season
):
    trends_df = single_models.int_pitcher_performance_trends(spark, season)
    assert [row[11:] for row in trends_df.collect()] == [
        (10, 0, 5, 1, Decimal("63.0"), Decimal("21.2"), 6, 24, 3, 3),
        (10, 1, 9, 1, Decimal("43.4"), Decimal("21.2"), 6, 24, 3, 3),
        (10, 3, 6, 1, Decimal("50.0"), Decimal("21.2"), 6, 24, 3, 3),
    ]


def test_season_value_and_cost_metrics(spark, season):
    frames = ModelFrames(spark, season)
    value_rows = collect_sorted_rows(
        frames["int_player_value_analysis"],
        "cost_per_primary_stat",
        "value_score",
        "value_efficiency",
    )
    assert value_rows == [(2_250_000, 20, 4), (2_400_000, -4, -1)]
    cost_rows = collect_sorted_rows(
        frames["player_performance_analysis"],
        "cost_per_hit",
        "cost_per_home_run",
        "cost_per_win",
    )
    assert cost_rows == [(None, None, 3_600_000), (1_125_000, 4_500_000, None)]


def test_roster_uses_run_date_and_featured_team_settings(spark, season):
    roster_df = single_models.dim_roster(
        spark, season, settings=Settings(date(2030, 1, 1), "TEAM7")
    )
    assert collect_sorted_rows(roster_df, "player_id", "age", "team_name") == [
        ("P1", None, "Anvils"),
        ("P2", 40, "Anvils"),
    ]
    assert collect_sorted_rows(
        single_models.dim_roster(spark, season), "age", "team_name"
    ) == [(None, None), (34, None)]


def test_display_order_sorts_nulls_first(spark, sources):
    salaries = [
        salary(amount=5, year=2019),
        salary(amount=1),
        salary(amount=None),
        salary(amount=2),
        salary(year=2018),
    ]
    source_dir = sources(
        raw_players=[make_player("P1", "Pitcher")], raw_salaries=salaries
    )
    sorted_df = single_models.pitcher_salary_analysis(spark, source_dir)
    assert [(row.year, row.salary) for row in sorted_df.collect()] == [
        (2024, None),
        (2024, 2),
        (2024, 1),
        (2019, 5),
    ]


@pytest.mark.parametrize(
    "name", ["int_pitcher_performance_trends", "int_player_value_analysis"]
)
def test_views_match_reference_sql_when_hot_key_is_split(spark, sources, name):
    row_indices = range(30_000)
    source_dir = sources(
        raw_game_stats=[
            *(
                make_game_line(game_id=f"G{i}", innings_pitched=1 + i % 7, win=1)
                for i in row_indices
            ),
            *(make_game_line(game_date=None, innings_pitched=2) for _ in range(10_001)),
            make_game_line("P2", innings_pitched=3),
        ],
        raw_players=[make_player("P1", "Pitcher"), make_player("P2", "Pitcher")],
        raw_salaries=[salary(amount=i) for i in row_indices],
    )
    with configured(spark, SPLIT_SKEW):
        assert_matches_sql(ModelFrames(spark, source_dir)[name], source_dir, name)


def test_pitcher_trends_match_reference_sql_with_skewed_players_table(spark, sources):
    duplicate_players = [
        make_player("P1", "Pitcher", last_name=str(i % 50)) for i in range(20_000)
    ]
    outings = [
        make_game_line(innings_pitched=7),
        make_game_line(game_date=None, innings_pitched=2),
        make_game_line("P2", innings_pitched=3),
    ]
    source_dir = sources(
        raw_game_stats=outings,
        raw_players=[*duplicate_players, make_player("P2", "Pitcher")],
    )
    name = "int_pitcher_performance_trends"
    with configured(spark, SPLIT_SKEW):
        assert_matches_sql(ModelFrames(spark, source_dir)[name], source_dir, name)


@pytest.mark.parametrize(
    ("run_date", "first_day", "last_day"),
    [
        (date(2024, 10, 1), date(2014, 10, 1), date(2025, 9, 30)),
        (date(2024, 2, 29), date(2014, 2, 28), date(2025, 2, 27)),
        (date(2003, 6, 1), date(2000, 1, 1), date(2004, 5, 31)),
        (date(2035, 6, 1), date(2025, 6, 1), date(2029, 12, 31)),
    ],
)
def test_spine_contains_every_date_in_range(spark, run_date, first_day, last_day):
    days = [
        row.date_day.toordinal() for row in Spine.around(run_date).days(spark).collect()
    ]
    assert days == list(range(first_day.toordinal(), last_day.toordinal() + 1))


def test_spine_is_empty_far_outside_supported_range(spark):
    spine = Spine.around(date(2050, 1, 1))
    assert spine.days(spark).isEmpty() and spine.season_dates() == []


def test_models_are_declared_in_topological_order():
    order = list(MODELS)
    for model in MODELS.values():
        assert all(
            order.index(name) < order.index(model.name)
            for name in model.inputs
            if name in MODELS
        )


def test_selects_models_by_lineage():
    expected_downstream = [
        "stg_teams",
        "dim_roster",
        "fct_player_salaries",
        "pitcher_salary_analysis",
    ]
    assert [
        model.name for model in get_downstream_models(["raw_teams"])
    ] == expected_downstream
    assert [model.name for model in get_upstream_models(["dim_roster"])] == [
        "stg_players",
        "stg_teams",
        "dim_roster",
    ]
    with pytest.raises(ValueError, match="raw_umpires"):
        get_downstream_models(["raw_umpires"])

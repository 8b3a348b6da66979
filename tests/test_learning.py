"""ML job tests: brute-force comparisons, holdout accuracy, and target leakage from the holdout season."""

from datetime import date

import numpy as np
import pytest

from scorebook.jobs import JOBS
from scorebook.learning import backtest
from scorebook.learning.profiles import PROFILE_STATS
from scorebook.plain_sql import load_named_sql
from scorebook.sources.schemas import RAW_TABLES
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_game_line,
    make_player,
    collect_sorted_rows,
    salary,
)

SEASONS_SQL = (
    f"(FROM ({load_named_sql('season_sums')}) WHERE player_id != 'P000000001')"
)
SEASON_SALARIES_SQL = f"""
    SELECT player_id, year, max(salary) AS salary FROM {SEASONS_SQL} JOIN raw_salaries USING (player_id, year)
    WHERE salary > 0 GROUP BY ALL
"""
HOME_RUN_RATES_SQL = f"""
    SELECT player_id, latest.year, sum(past.home_runs) / sum(past.at_bats), max(latest.home_runs / latest.at_bats)
    FROM {SEASONS_SQL} AS latest JOIN {SEASONS_SQL} AS past USING (player_id)
    WHERE latest.year = (SELECT max(year) FROM {SEASONS_SQL}) AND past.year < latest.year AND latest.at_bats >= 30
    GROUP BY ALL HAVING sum(past.at_bats) >= 30
"""
OUTINGS_SQL = """
    SELECT player_id, game_date, max(if(innings_pitched >= 6 AND earned_runs <= 3, 1, 0))
    FROM raw_game_stats JOIN raw_players USING (player_id)
    WHERE innings_pitched > 0 AND game_date IS NOT NULL AND position = 'Pitcher' AND player_id != 'P000000001'
    GROUP BY ALL
"""


@pytest.fixture(params=["medium_league", "messy_league"])
def league(request):
    return request.getfixturevalue(request.param)


def compute_batting_profiles(league):
    seasons = (
        run_duckdb_query(league, f"FROM {SEASONS_SQL} WHERE at_bats >= 50")
        .df()
        .set_index(["player_id", "year"])
    )
    return seasons[list(PROFILE_STATS)].div(seasons.at_bats, axis=0)


def assert_reported_errors(spark, name, model_residuals, baseline_residuals):
    """Assert that the audit table's MSE values match the residuals and return the model-to-baseline MSE ratio."""
    model_mse, baseline_mse = (
        float(np.mean(np.square(residuals)))
        for residuals in (model_residuals, baseline_residuals)
    )
    assert_same_rows(
        collect_sorted_rows(
            spark.table(f"audit.{name}_errors"), "model_mse", "baseline_mse"
        ),
        [(model_mse, baseline_mse)],
    )
    return model_mse / baseline_mse


def test_comparable_batters_match_brute_force_search(spark, league):
    profiles = compute_batting_profiles(league)
    actual = JOBS["comparable_batters"](spark, league).toPandas()
    expected = []
    for year, season in profiles.groupby("year"):
        nearest_distances = np.sort(
            np.linalg.norm(season.to_numpy()[:, None] - season.to_numpy(), axis=2)
        )[:, 1:6]
        for (player_id, _), distances in zip(
            season.index, nearest_distances.tolist(), strict=True
        ):
            expected += [
                (player_id, year, rank, distance)
                for rank, distance in enumerate(distances, start=1)
            ]
    assert_same_rows(
        actual[["player_id", "year", "place", "distance"]].itertuples(index=False),
        expected,
    )
    player_features, neighbour_features = (
        profiles.loc[list(zip(actual[column], actual.year, strict=True))].to_numpy()
        for column in ("player_id", "comparable_player_id")
    )
    assert np.allclose(
        actual.distance, np.linalg.norm(player_features - neighbour_features, axis=1)
    )


def test_archetype_clusters_are_compact_and_persisted(spark, league, medium_league):
    profiles = compute_batting_profiles(league)
    actual = (
        JOBS["batter_archetypes"](spark, league)
        .toPandas()
        .set_index(["player_id", "year"])
    )
    assert sorted(actual.index) == sorted(profiles.index)
    scaled = ((profiles - profiles.mean()) / profiles.std(ddof=0)).loc[actual.index]
    centroids = scaled.groupby(actual.archetype).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.archetype]
    )
    assert np.mean(distances.argmin(axis=1) == actual.archetype) >= 0.95
    cluster_sizes = collect_sorted_rows(
        spark.table("mart.batter_archetype_profiles"), "archetype", "seasons"
    )
    assert cluster_sizes == sorted(actual.archetype.value_counts().items())
    assert league != medium_league or np.mean(actual.distance**2) <= 3.1


def test_fair_salary_model_beats_geometric_mean_baseline(spark, league, medium_league):
    salaries = run_duckdb_query(league, SEASON_SALARIES_SQL).df()
    is_latest = salaries.year == salaries.year.max()
    actual = JOBS["fair_salary_model"](spark, league).toPandas()
    assert_same_rows(
        actual[salaries.columns].itertuples(index=False),
        salaries[is_latest].itertuples(index=False),
    )
    assert np.allclose(actual.pay_ratio * actual.fair_salary, actual.salary)
    baseline_residuals = (
        np.log(actual.salary) - np.log(salaries.salary[~is_latest]).mean()
    )
    mse_ratio = assert_reported_errors(
        spark, "fair_salary", np.log(actual.pay_ratio), baseline_residuals
    )
    assert league != medium_league or np.sqrt(mse_ratio) <= 0.85


def test_home_run_projection_beats_historical_mean_baseline(
    spark, league, medium_league
):
    actual = JOBS["home_run_projection"](spark, league).toPandas()
    assert_same_rows(
        actual.iloc[:, :4].itertuples(index=False),
        run_duckdb_query(league, HOME_RUN_RATES_SQL).fetchall(),
    )
    assert actual.projected_rate.between(0, 1).all()
    residuals = (
        prediction - actual.actual_rate
        for prediction in (actual.projected_rate, actual.past_rate.mean())
    )
    mse_ratio = assert_reported_errors(spark, "home_run_projection", *residuals)
    assert league != medium_league or np.sqrt(mse_ratio) <= 0.85


def test_quality_start_forecast_beats_base_rate(spark, league, medium_league):
    outings = run_duckdb_query(league, OUTINGS_SQL).fetchall()
    latest_year = max(game_date.year for _, game_date, _ in outings)
    actual = JOBS["quality_start_forecast"](spark, league).toPandas()
    assert_same_rows(
        actual.iloc[:, :3].itertuples(index=False),
        [row for row in outings if row[1].year == latest_year],
    )
    assert actual.probability.between(0, 1).all()
    base_rate = np.mean(
        [outcome for _, game_date, outcome in outings if game_date.year < latest_year]
    )
    residuals = (
        prediction - actual.quality_start
        for prediction in (actual.probability, base_rate)
    )
    mse_ratio = assert_reported_errors(spark, "quality_start_forecast", *residuals)
    assert league != medium_league or mse_ratio <= 0.85


@pytest.mark.parametrize(
    ("name", "prediction", "compared", "table", "altered"),
    [
        (
            "fair_salary_model",
            "fair_salary",
            "true",
            "raw_salaries",
            "salary * if(year >= 2024, 3, 1) AS salary",
        ),
        (
            "home_run_projection",
            "projected_rate",
            "true",
            "raw_game_stats",
            "if(year(game_date) = 2024, 1, home_runs) AS home_runs",
        ),
        (
            "quality_start_forecast",
            "probability",
            "game_date <= '2024-06-01'",
            "raw_game_stats",
            "if(game_date >= '2024-06-01', 9, earned_runs) AS earned_runs",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_league, tmp_path, name, prediction, compared, table, altered
):
    for source in RAW_TABLES:
        relation = run_duckdb_query(
            small_league,
            f"SELECT * {f'REPLACE ({altered})' if source == table else ''} FROM {source}",
        )
        relation.write_parquet(str(tmp_path / f"{source}.parquet"))
    before_df, after_df = (
        JOBS[name](spark, source_dir).where(compared)
        for source_dir in (small_league, str(tmp_path))
    )
    columns = [*before_df.columns[:2], prediction]
    assert not before_df.isEmpty()
    assert_same_rows(
        collect_sorted_rows(before_df, *columns),
        collect_sorted_rows(after_df, *columns),
    )


@pytest.mark.parametrize(
    "name", ["fair_salary_model", "quality_start_forecast", "batter_archetypes"]
)
def test_single_season_returns_finite_result(spark, sources, name):
    source_dir = sources(
        raw_game_stats=[make_game_line(at_bats=60, innings_pitched=7)],
        raw_players=[make_player("P1", "Pitcher")],
        raw_salaries=[salary()],
    )
    (row,) = JOBS[name](spark, source_dir).collect()
    assert np.isfinite(row[-1])


@pytest.mark.parametrize("seasons", [2, 3])
@pytest.mark.parametrize(
    "name",
    [
        "fair_salary_model",
        "home_run_projection",
        "quality_start_forecast",
        "batter_archetypes",
        "comparable_batters",
    ],
)
def test_two_player_dataset_returns_finite_results(spark, sources, name, seasons):
    player_seasons = [
        (f"P{number}", number, 2024 - offset)
        for number in (1, 2)
        for offset in range(seasons)
    ]
    source_dir = sources(
        raw_game_stats=[
            make_game_line(
                player_id,
                date(year, 5, 1),
                at_bats=60,
                home_runs=number,
                innings_pitched=3 * number,
            )
            for player_id, number, year in player_seasons
        ],
        raw_players=[make_player("P1", "Pitcher"), make_player("P2", "Pitcher")],
        raw_salaries=[
            salary(player_id, number * 10**6, year)
            for player_id, number, year in player_seasons
        ],
    )
    rows = JOBS[name](spark, source_dir).collect()
    assert {row.player_id for row in rows} == {"P1", "P2"} and np.isfinite(
        [row[-1] for row in rows]
    ).all()


@pytest.mark.parametrize("name", ["quality_start_forecast", "batter_archetypes"])
def test_non_convergence_is_logged_only_at_max_iterations(
    spark, small_league, monkeypatch, caplog, name
):
    JOBS[name](spark, small_league)
    assert "not converged" not in caplog.text
    monkeypatch.setattr(backtest, "MAX_ITERATIONS", 1)
    JOBS[name](spark, small_league)
    assert "not converged" in caplog.text

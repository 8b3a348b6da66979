"""Registry of jobs the CLI can run by name. Each takes a SparkSession and source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from scorebook.analysis import (
    batting,
    careers,
    estimates,
    opponents,
    payroll,
    pitching,
    splits,
    teams,
)
from scorebook.incremental import contracts, history, latest_delivery, player_seasons
from scorebook.learning import fair_salary, home_runs, profiles, quality_starts
from scorebook.metrics import questions, reports
from scorebook.plans import exports, full_build, rebuild, refresh, single_models
from scorebook.quality import audits, changes, drift, expressions, repairs, runs
from scorebook.sources import csv_deliveries, freshness
from scorebook.streaming import (
    announcements,
    ingest,
    load_monitor,
    season_totals,
    team_payroll,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        full_build.warehouse_build,
        full_build.warehouse_build_resume,
        refresh.warehouse_refresh,
        rebuild.salary_models_rebuild_dev,
        exports.saved_reports_export,
        freshness.source_freshness,
        csv_deliveries.csv_load_sources,
        csv_deliveries.csv_load_game_stats,
        csv_deliveries.csv_load_players,
        csv_deliveries.csv_load_salaries_trimmed,
        single_models.stg_players,
        single_models.stg_teams,
        single_models.stg_salaries,
        single_models.stg_game_stats,
        single_models.int_pitcher_performance_trends,
        single_models.int_player_value_analysis,
        single_models.dim_roster,
        single_models.fct_player_salaries,
        single_models.player_performance_analysis,
        single_models.pitcher_salary_analysis,
        single_models.time_spine_daily,
        reports.salary_by_position_and_season,
        reports.salary_by_league_and_season,
        reports.pitcher_performance_by_season,
        reports.home_run_leaders_by_season,
        reports.pitcher_cost_efficiency,
        reports.batting_trends_by_season,
        reports.salary_efficiency_by_season,
        runs.dq_staging_tests,
        runs.dq_intermediate_tests,
        runs.dq_mart_tests,
        runs.dq_duplicate_keys,
        runs.dq_unaccepted_values,
        runs.dq_box_score_rules,
        expressions.dq_model_expression_tests,
        audits.dq_orphan_players,
        audits.dq_source_profile,
        audits.dq_mart_reconciliation,
        audits.dq_namesake_collisions,
        drift.dq_null_rate_drift,
        repairs.dq_orphan_matches,
        repairs.dq_redelivery_impact,
        repairs.dq_register_drift,
        changes.mart_changes_since_load,
        questions.metric_dimension_values,
        questions.adhoc_metric_query,
        questions.salary_metrics_by_team,
        questions.pitching_metrics_filtered,
        questions.pay_and_output_by_roster_position,
        questions.power_hitter_pay_by_league,
        questions.career_metrics_by_player,
        questions.all_metrics_overall,
        questions.cumulative_salary_by_season,
        questions.cumulative_home_runs_by_season,
        questions.cumulative_home_runs_by_player,
        batting.daily_batting_on_spine,
        batting.season_leaderboards,
        batting.hitting_streaks,
        batting.batting_aging_curve,
        opponents.opponent_adjusted_batting,
        latest_delivery.game_stats_latest_delivery,
        player_seasons.player_seasons_incremental_merge,
        contracts.salaries_upsert,
        history.roster_position_history,
        history.batting_by_position_at_game_time,
        ingest.stream_game_stats_ingest,
        season_totals.stream_player_season_totals,
        announcements.stream_quality_starts,
        load_monitor.stream_load_monitor,
        team_payroll.stream_team_payroll,
        pitching.season_rates_precise,
        pitching.pitcher_season_to_date_form,
        payroll.roster_current_team,
        payroll.team_payroll_efficiency,
        payroll.payroll_rollup,
        payroll.salary_year_over_year,
        payroll.contract_coverage_gaps,
        careers.debut_cohort_retention,
        careers.team_roster_turnover,
        splits.player_team_splits,
        teams.team_standings,
        teams.team_strength_ratings,
        estimates.approx_active_players,
        estimates.approx_salary_quantiles,
        estimates.approx_frequent_keys,
        profiles.comparable_batters,
        profiles.batter_archetypes,
        fair_salary.fair_salary_model,
        home_runs.home_run_projection,
        quality_starts.quality_start_forecast,
    )
}

WITH reports(report_name, seasons) AS (
    SELECT 'salary_by_position_and_season', list(season_date) FROM {salary_by_position_and_season}
    UNION ALL SELECT 'salary_by_league_and_season', list(season_date) FROM {salary_by_league_and_season}
    UNION ALL SELECT 'pitcher_performance_by_season', list(season_date) FROM {pitcher_performance_by_season}
    UNION ALL SELECT 'home_run_leaders_by_season', list(season_date) FROM {home_run_leaders_by_season}
    UNION ALL SELECT 'pitcher_cost_efficiency', list(season_date) FROM {pitcher_cost_efficiency}
    UNION ALL SELECT 'batting_trends_by_season', list(season_date) FROM {batting_trends_by_season}
    UNION ALL SELECT 'salary_efficiency_by_season', list(season_date) FROM {salary_efficiency_by_season}
)
SELECT report_name, 'mart' AS schema_name, coalesce(len(seasons), 0) AS row_count, list_min(seasons) AS first_season,
       list_max(seasons) AS last_season
FROM reports
